"""Stable hash buckets and train/val/test assignment as native expressions.

A key's bucket depends on nothing but the key, so a visit keeps its split as
the data grows, across reruns and under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLITS = ("train", "val", "test")


def hash_bucket(c: Column, buckets: int = 100) -> Column:
    """The whole 128-bit MD5 digest of the key's UTF-8 bytes, modulo ``buckets``.

    The digest is too wide for any integer type, so it is read as four 32-bit
    words a, b, c, d (most significant first) and reduced with
    ``(a * 2^96 + b * 2^64 + c * 2^32 + d) mod n`` term by term, which keeps
    every intermediate value inside a 64-bit integer.
    """
    digest = F.md5(c)
    words = [
        F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint")
        for start in (1, 9, 17, 25)
    ]
    weights = [pow(2, shift, buckets) for shift in (96, 64, 32, 0)]
    total = sum((w * F.lit(k) for w, k in zip(words, weights)), F.lit(0))
    return F.pmod(total, F.lit(buckets)).cast("int")


def split_cut_points(train_ratio: float, val_ratio: float) -> tuple[int, int]:
    """Bucket bounds for train and val, truncated as binary floating point.

    ``(0.70, 0.15)`` gives ``(70, 85)``; ``(0.70, 0.20)`` gives ``(70, 89)``
    because ``0.9 * 100`` is just below 90.  Negative ratios or ratios summing
    above 1 are rejected.
    """
    if train_ratio < 0 or val_ratio < 0:
        raise ValueError(f"split ratios must not be negative: {train_ratio}, {val_ratio}")
    if train_ratio + val_ratio > 1:
        raise ValueError(f"split ratios sum above 1: {train_ratio} + {val_ratio}")
    return int(train_ratio * 100), int((train_ratio + val_ratio) * 100)


def split_of(key: Column, train_ratio: float = 0.70, val_ratio: float = 0.15) -> Column:
    """'train', 'val' or 'test' from the key's hash bucket; a NULL key fails the job."""
    train_cut, val_cut = split_cut_points(train_ratio, val_ratio)
    bucket = hash_bucket(key)
    return (
        F.when(key.isNull(), F.raise_error(F.lit("split key is NULL")).cast("string"))
        .when(bucket < train_cut, F.lit("train"))
        .when(bucket < val_cut, F.lit("val"))
        .otherwise(F.lit("test"))
    )
