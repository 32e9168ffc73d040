"""Counting hashed features of a corpus by class, as one vector for each class."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

BUCKETS = 1 << 16
_CUT = 1 << 12
_SCHEMA = "class string, cut int, task int, counts binary"


def class_counts(rows: DataFrame, count: Callable[[Iterable[pa.RecordBatch], dict[str, np.ndarray]], None]) -> dict[str, np.ndarray]:
    """The number of features in each of the 65,536 buckets, for each class.

    ``count`` adds a task's rows to vectors by class name. Tasks send their vectors in
    cuts, which are summed in two steps, so the driver gets one vector for each class
    whatever the size of the corpus.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        count(batches, found)
        mine = TaskContext.get().partitionId() % 256
        for name, vector in found.items():
            for cut in range(0, BUCKETS, _CUT):
                if (part := vector[cut : cut + _CUT]).any():
                    yield pa.RecordBatch.from_pydict(
                        {"class": [name], "cut": pa.array([cut], pa.int32()), "task": pa.array([mine], pa.int32()), "counts": [part.tobytes()]}
                    )

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(_CUT, np.int64)
        for x in table["counts"]:
            total += np.frombuffer(x.as_buffer(), np.int64)
        return pa.table({"class": table["class"][:1], "cut": table["cut"][:1], "task": table["task"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    sums = rows.mapInArrow(task, _SCHEMA).groupBy("class", "cut", "task").applyInArrow(add, _SCHEMA).groupBy("class", "cut").applyInArrow(add, _SCHEMA)
    found: dict[str, np.ndarray] = {}
    for row in sums.collect():
        found.setdefault(row["class"], np.zeros(BUCKETS, np.int64))[row.cut : row.cut + _CUT] = np.frombuffer(row.counts, np.int64)
    return found
