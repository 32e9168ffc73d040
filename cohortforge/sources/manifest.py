"""What the storage layers hold at present.

Data is always written to a new folder. It takes effect when a record of it is added to
the layer's manifest, in one small file that appears whole or not at all, so readers see the
old state or the new one and a write that fails changes nothing. Of several records for one
table and key (a load date, a snapshot date, a version) the latest counts; the writers'
clocks decide which that is.

Nothing is deleted. Folders that no record needs any more are listed by
:func:`superseded_folders` for whoever looks after the store.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from functools import reduce
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

MANIFEST = "_manifest"
RECORD = (
    "written_at string, table_name string, key string, schema string, "
    "pieces array<struct<folder: string, rows: bigint, source: string, replaced: bigint>>, counts map<string, bigint>"
)


def join_path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def is_missing(error: AnalysisException) -> bool:
    """True if a read failed because there is no such folder, or no data file in it."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def new_stamp() -> str:
    """A name for what is written now: later ones sort after earlier ones."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"


@dataclass(frozen=True)
class Piece:
    """One folder of data, below the layer's root. ``source`` names the folder of the layer
    before that it was made from. ``replaced`` is the number of keys whose rows in older pieces
    of the same part no longer count."""

    folder: str
    rows: int
    source: str | None = None
    replaced: int | None = None


@dataclass(frozen=True)
class Part:
    """A table's data for one key, and the schema and counts that were recorded with it."""

    table: str
    key: str
    pieces: tuple[Piece, ...]
    schema: StructType
    counts: dict[str, int] = field(default_factory=dict)

    @property
    def rows(self) -> int:
        return sum(piece.rows for piece in self.pieces)


def add_entries(spark: SparkSession, log: str, entries: Iterable[Mapping]) -> None:
    """Add entries to a log: one new file of JSON lines, which appears whole or not at all."""
    if lines := [F.lit(json.dumps(entry)) for entry in entries]:
        text = spark.range(0, 1, 1, 1).select(F.explode(F.array(*lines)).alias("value"))
        text.write.text(join_path(log, new_stamp()))


def read_entries(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All entries of a log, none if nothing was added yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").json(log)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


def _records(spark: SparkSession, root: str) -> list:
    return sorted(read_entries(spark, join_path(root, MANIFEST), RECORD).collect(), key=lambda row: row.written_at)


def current_parts(spark: SparkSession, root: str, table: str | None = None) -> list[Part]:
    """The parts in effect, by table and key. There is one for each load, snapshot or version."""
    latest = {(row.table_name, row.key): row for row in _records(spark, root) if table in (None, row.table_name)}
    return [
        Part(row.table_name, row.key, tuple(Piece(*piece) for piece in row.pieces), StructType.fromJson(json.loads(row.schema)), row.counts or {})
        for _name, row in sorted(latest.items())
    ]


def record(spark: SparkSession, root: str, parts: Iterable[Part]) -> None:
    """Put the parts into effect, all at once."""
    stamp = new_stamp()
    entries = (
        {
            "written_at": stamp, "table_name": part.table, "key": part.key, "schema": part.schema.json(),
            "pieces": [asdict(piece) for piece in part.pieces], "counts": part.counts,
        }
        for part in parts
    )
    add_entries(spark, join_path(root, MANIFEST), entries)


def superseded_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders that were in effect once and are no longer, for deletion by the store's owner."""
    needed = {piece.folder for part in current_parts(spark, root) for piece in part.pieces}
    return sorted({join_path(root, piece.folder) for row in _records(spark, root) for piece in row.pieces} - {join_path(root, x) for x in needed})


def merged_schema(schemas: Iterable[StructType]) -> StructType:
    """All columns by name, in order of appearance."""
    found: dict[str, StructField] = {}
    for schema in schemas:
        for column in schema:
            known = found.setdefault(column.name, StructField(column.name, column.dataType))
            if known.dataType != column.dataType:
                raise TypeError(f"column {column.name} is {known.dataType.simpleString()} in one part and {column.dataType.simpleString()} in another")
    return StructType(list(found.values()))


def read_parts(spark: SparkSession, root: str, parts: Iterable[Part], in_folder_names: Mapping[str, str] | None = None) -> DataFrame:
    """The rows of some parts with the columns of all of them, NULL where a part lacks one.

    Schemas come from the manifest, so no data file is opened to find them. The columns
    ``in_folder_names`` (name and type) are restored from ``name=value`` folders and come last.
    """
    parts = list(parts)
    schema = merged_schema(part.schema for part in parts)
    for name, kind in (in_folder_names or {}).items():
        schema = StructType([column for column in schema if column.name != name]).add(name, kind)
    # Spark reads folders together if their names hold the same columns.
    alike: dict[tuple[str, ...], set[str]] = {}
    for folder in {piece.folder for part in parts for piece in part.pieces if piece.rows}:
        alike.setdefault(tuple(re.findall(r"([^/=]+)=", folder)), set()).add(join_path(root, folder))
    if not alike:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).option("basePath", root)
    frames = [reader.parquet(*sorted(folders)).select(*(f"`{name}`" for name in schema.names)) for folders in alike.values()]
    return reduce(DataFrame.unionByName, frames)
