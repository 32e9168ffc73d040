"""Reading and writing the storage layers.

Layout under a storage root::

    drop-zone/<table>/*.csv                                   raw exports (headered CSV)
    bronze/<table>/write=W/ingestion_date=D/                  one batch per load, all strings + lineage
    silver/<table>/write=W/batch=D/                           cleaned rows of one batch, shared by snapshots
    silver/<table>/write=W/batch=all/                         a table that a snapshot makes anew
    gold/training_set/write=W/version=V/split=S/              training rows made for one version, shared by later ones

Each layer has a manifest (see :mod:`cohortforge.sources.manifest`) of the folders that
count. Every write replaces exactly one date (a bronze batch, a silver snapshot or a gold
version) when it is complete, and leaves all others untouched: a rerun is idempotent, and
after a failed one the earlier data is still there. Bronze batches that other tools wrote
to ``<table>/ingestion_date=D/`` are read too.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cohortforge.operators.parallelism import if_few, run_concurrently
from cohortforge.sources.large_csv import read_large_csv
from cohortforge.sources.manifest import Part, Piece, current_parts, is_missing, join_path, new_stamp, read_parts, record
from cohortforge.sources.tables import LOAD_DATE_COLUMN

# Reader options for exported CSV.  Values stay strings exactly as written:
# no type inference, no whitespace trimming, and a quoted value may span
# lines (notes do) or contain doubled quotes.
RAW_CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def today_utc() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d")


def date_text(value: str | date | None) -> str:
    if value is None:
        return today_utc()
    if isinstance(value, date):
        return value.isoformat()
    return date.fromisoformat(value).isoformat()


# ---- raw exports -------------------------------------------------------------------------


HEADER_READERS = 16


def export_files(spark: SparkSession, path: str) -> list[str]:
    """The files of a landing directory; none if it is empty or absent."""
    try:
        return sorted(unquote(f) for f in spark.read.text(path).inputFiles())
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return []


def read_csv_files(
    spark: SparkSession,
    files: Sequence[str],
    options: Mapping[str, str] | None = None,
    malformed: str | None = None,
    split_files: bool = False,
) -> DataFrame:
    """Read headered CSV files whose columns may differ in number and order.

    Spark applies one header to all files of a read, so files are grouped by
    their own header and the groups are joined by column name; a column that a
    file lacks is NULL there.  Only the first record of each file is read to
    group them.

    A record with fewer fields than its header ends in NULLs, and of one with
    more the surplus is not read.  With ``malformed``, a column of that name
    holds the whole text of such records and is NULL for all others.

    Each file is read by one task, or with ``split_files`` by as many as its size
    needs (see :mod:`cohortforge.sources.large_csv`), at the price of two shuffles.
    """

    def read(group: list[str], header: Sequence[str] = ()) -> DataFrame:
        chosen = {**RAW_CSV_OPTIONS, **(options or {})}
        schema = StructType([StructField(c, StringType()) for c in (*header, *([malformed] if malformed else []))])
        if malformed:
            chosen["columnNameOfCorruptRecord"] = malformed
        if header and split_files:
            return read_large_csv(spark, group, schema, chosen)
        reader = spark.read.options(**chosen)
        return (reader.schema(schema) if malformed and header else reader).csv(group)

    if len(files) == 1 and not malformed and not split_files:
        return read([files[0]])
    with ThreadPoolExecutor(max_workers=HEADER_READERS) as pool:
        headers = list(pool.map(lambda f: tuple(read([f]).columns), files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files, strict=True):
        if header:
            groups.setdefault(header, []).append(file)
    frames = [read(group, header) for header, group in groups.items()] or [read([files[0]])]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def number_of_fields(record_text: Column, separator: str = ",") -> Column:
    """How many fields a CSV record has; separators and quotes inside quotes are text."""
    bare = F.regexp_replace(record_text, '"[^"]*"', "")
    return (F.length(bare) - F.length(F.replace(bare, F.lit(separator), F.lit(""))) + 1).cast("int")


def read_raw_csv(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None, split_files: bool = False
) -> DataFrame:
    """Read a directory of headered CSV exports, every column a string named by the header.

    An empty field is NULL; a lone space, the text ``NULL`` and leading zeros
    are kept as written.  ``multiLine`` parsing keeps quoted line breaks
    inside their value; it reads each file in one task, so parallelism comes
    from the number of export files, unless ``split_files`` is set.  Raises ``FileNotFoundError`` if there is
    no file.
    """
    files = export_files(spark, path)
    if not files:
        raise FileNotFoundError(f"no export files in {path}")
    return read_csv_files(spark, files, options, split_files=split_files)


def add_lineage(df: DataFrame, source_path: str, ingested_at: datetime | None = None) -> DataFrame:
    """Append ``_ingestion_timestamp`` (one value for the whole write) and ``_source_path``.

    The source path is the landing directory, not the file name.  Without
    ``ingested_at`` the time is the query's current timestamp, which Spark
    evaluates once per query.
    """
    stamp: Column = F.current_timestamp() if ingested_at is None else F.lit(ingested_at).cast("timestamp")
    return df.withColumns({"_ingestion_timestamp": stamp, "_source_path": F.lit(source_path)})


# ---- counting while writing ---------------------------------------------------------------


def observed(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach metrics computed while ``df`` is written, so counts need no second scan."""
    observation = Observation(name)
    aggs = metrics or {"rows": F.count(F.lit(1))}
    return df.observe(observation, *[c.alias(k) for k, c in aggs.items()]), observation


# ---- bronze -----------------------------------------------------------------------------------


# Snapshots and versions are kept for long, and text takes about a third less room this way.
STORED = {"compression": "zstd"}


def write_part(df: DataFrame, root: str, table: str, key: str, subfolder: str) -> Part:
    """Write a table's rows for a key to a new folder; they take effect once the result is recorded."""
    folder = f"{table}/write={new_stamp()}/{subfolder}"
    counted, observation = observed(df, f"write-{table}")
    counted.write.options(**STORED).parquet(join_path(root, folder))
    return Part(table, key, (Piece(folder, int(observation.get["rows"])),), df.schema)


def write_batch_part(df: DataFrame, root: str, table: str, day: str) -> Part:
    return write_part(df.drop(LOAD_DATE_COLUMN), root, table, day, f"{LOAD_DATE_COLUMN}={day}")


def _plain_batches(spark: SparkSession, root: str, table: str) -> list[Part]:
    """The batches of a table that lie in dated folders without a record."""
    try:
        files = spark.read.schema("x int").option("recursiveFileLookup", "true").parquet(join_path(root, table)).inputFiles()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return []
    dated = re.compile(rf"/{table}/{LOAD_DATE_COLUMN}=(\d{{4}}-\d{{2}}-\d{{2}})/[^/]+$")
    days = sorted({found[1] for file in files if (found := dated.search(file))})

    def describe(day: str) -> Part:
        folder = f"{table}/{LOAD_DATE_COLUMN}={day}"
        batch = spark.read.parquet(join_path(root, folder))
        return Part(table, day, (Piece(folder, batch.count()),), batch.schema)

    with ThreadPoolExecutor(max_workers=HEADER_READERS) as pool:
        return list(pool.map(describe, days))


def bronze_parts(spark: SparkSession, root: str, tables: Sequence[str]) -> dict[str, list[Part]]:
    """The batches of each table, by date."""
    known = current_parts(spark, root)
    found = {table: [part for part in known if part.table == table] for table in tables}
    return {table: parts or _plain_batches(spark, root, table) for table, parts in found.items()}


def record_batches(spark: SparkSession, root: str, batches: Sequence[Part]) -> None:
    """Put new batches into effect together. A table's first record lists the dated folders
    that it had before, too, so that they stay in effect."""
    known = {part.table for part in current_parts(spark, root)}
    before = [part for table in {x.table for x in batches} - known for part in _plain_batches(spark, root, table)]
    new = {(part.table, part.key) for part in batches}
    record(spark, root, [*(x for x in before if (x.table, x.key) not in new), *batches])


def write_bronze_batch(
    df: DataFrame, root: str, table: str, ingestion_date: str | date | None = None
) -> int:
    """Write one dated batch of a table; returns rows written.

    Rewriting a date replaces exactly that date, once all of it is written.
    Without a date the batch is dated today in UTC.
    """
    part = write_batch_part(df, root, table, date_text(ingestion_date))
    record_batches(df.sparkSession, root, [part])
    return part.rows


def read_batches(spark: SparkSession, root: str, batches: Sequence[Part]) -> DataFrame:
    """The rows of some batches, ``ingestion_date`` restored from the folder names."""
    return read_parts(spark, root, batches, {LOAD_DATE_COLUMN: "date"})


def read_all_batches(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every batch of a bronze table at once, ``ingestion_date`` restored from the folder names.

    The result has the columns of all batches, NULL where a batch lacks one.
    Raises ``FileNotFoundError`` if the table has no batch.
    """
    batches = bronze_parts(spark, root, [table])[table]
    if not batches:
        raise FileNotFoundError(f"no batch of {table} in {root}")
    return read_batches(spark, root, batches)


# ---- silver -----------------------------------------------------------------------------------

WHOLE_TABLE = "batch=all"


def write_silver_snapshot(
    tables: Mapping[str, DataFrame], root: str, processing_date: str | date
) -> dict[str, int]:
    """Write each table of the snapshot for one date; returns rows per table.

    The tables are written concurrently and take effect together.  A rerun for
    the same date replaces them; if it fails midway, the snapshot stays as it was.
    """
    if not tables:
        return {}
    day = date_text(processing_date)
    written = run_concurrently(
        {name: (lambda n=name, df=df: write_part(df, root, n, day, WHOLE_TABLE)) for name, df in tables.items()}
    )
    record(next(iter(tables.values())).sparkSession, root, written.values())
    return {name: part.rows for name, part in written.items()}


def read_silver_snapshot(spark: SparkSession, root: str, processing_date: str | date, table: str) -> DataFrame:
    """One table of one silver snapshot; the data of other snapshots is never listed.

    Raises ``FileNotFoundError`` if there is no complete snapshot of that date.
    """
    day = date_text(processing_date)
    for part in current_parts(spark, root, table):
        if part.key == day:
            return read_parts(spark, root, [part])
    raise FileNotFoundError(f"no silver snapshot of {table} for {day} in {root}")


# ---- gold -------------------------------------------------------------------------------------

GOLD_TABLE = "training_set"
# Inside a piece of a version: the visits whose rows in the version's older pieces no longer count.
REPLACED = "_replaced"
REPLACED_COLUMNS = "visit string, replaced_by string"


def write_gold_part(gold: DataFrame, root: str, version: str, splits=("train", "val", "test")) -> Part:
    """Write training rows for a version, one folder per split; they take effect once recorded.

    Rows are dealt out by split before the write, and a large split to as many
    tasks as its size needs, so each split has few files of even size.
    """
    metrics = {s: F.count_if(F.col("split") == F.lit(s)) for s in splits}
    counted, observation = observed(gold.hint("rebalance", "split"), f"gold-{version}", rows=F.count(F.lit(1)), **metrics)
    folder = f"{GOLD_TABLE}/write={new_stamp()}/version={version}"
    counted.write.options(**STORED).partitionBy("split").parquet(join_path(root, folder))
    found = {name: int(n) for name, n in observation.get.items()}
    rows = found.pop("rows")
    return Part(GOLD_TABLE, version, (Piece(folder, rows),), gold.schema, found)


def write_gold_version(gold: DataFrame, root: str, version: str, splits=("train", "val", "test")) -> dict[str, int]:
    """Replace one training-set version by the given rows; returns rows per split.

    The version takes effect once it is complete; a failed rewrite leaves the old one.
    """
    part = write_gold_part(gold, root, version, splits)
    record(gold.sparkSession, root, [part])
    return part.counts


def written(folder: str) -> str:
    """The write that a folder belongs to; none for folders of other tools."""
    return next((x.removeprefix("write=") for x in folder.split("/") if x.startswith("write=")), "none")


def version_rows(spark: SparkSession, root: str, part: Part, visits: DataFrame | None = None) -> DataFrame:
    """The rows of a training-set version and, in ``write``, which write each is from. With
    ``visits``, a table of their ids in a column ``visit``, only rows of these."""
    rows = read_parts(spark, root, [part], {"write": "string"})
    if visits is not None:
        rows = rows.join(visits, F.col("encounter_id") == F.col("visit"), "left_semi")
    if lists := [join_path(root, x.folder, REPLACED) for x in part.pieces if x.replaced]:
        replaced = if_few(spark.read.schema(REPLACED_COLUMNS).parquet(*lists), sum(x.replaced or 0 for x in part.pieces))
        rows = rows.join(replaced, (F.col("encounter_id") == F.col("visit")) & (F.col("write") < F.col("replaced_by")), "left_anti")
    return rows


def read_gold_version(spark: SparkSession, root: str, version: str) -> DataFrame:
    """One training-set version; ``FileNotFoundError`` if it was never completed."""
    for part in current_parts(spark, root, GOLD_TABLE):
        if part.key == version:
            return version_rows(spark, root, part).drop("write")
    raise FileNotFoundError(f"no training-set version {version} in {root}")
