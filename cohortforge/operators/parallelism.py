"""Running independent jobs together."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

T = TypeVar("T")
# So many keys fit into the memory of every executor, as a hash table of about 200 MB.
FEW_KEYS = 2_000_000


def if_few(keys: DataFrame, rows: int) -> DataFrame:
    """Keys to join with, sent to all executors if there are at most ``FEW_KEYS``. The rows on
    the other side, with their long texts, then stay where they are."""
    return F.broadcast(keys) if rows <= FEW_KEYS else keys


def run_concurrently(tasks: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent driver-side actions (one Spark job each) at the same time.

    Small tables then share the cluster instead of queueing behind each
    other.  Every task runs to completion; the first failure is raised
    afterwards, so a stage either finishes or raises as a whole.
    """
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        wait(futures.values())
    return {name: future.result() for name, future in futures.items()}
