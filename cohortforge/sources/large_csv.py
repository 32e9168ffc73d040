"""Reading large CSV files with many tasks, though quoted values may span lines.

A line break ends a record only outside quotes, so a task that starts inside a file
can't tell by itself where records begin.  Here every block of a file numbers its lines
for both cases, and a running sum over the blocks' quotes then settles which one holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def csv_records(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """(file, number, record): the text of each record of CSV files, numbered from 1 per file.

    Quotes inside a value must be doubled and the value quoted, as CSV writers do; a lone
    quote would turn the rest of its file inside out.  Blocks are as large as Spark's
    ``spark.sql.files.maxPartitionBytes``, and the result is the same for any size.
    """
    lines = spark.read.option("lineSep", "\n").text(list(files)).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    in_block = Window.partitionBy("file", "block").orderBy("line")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    odd = F.coalesce(F.sum(quotes).over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    lines = lines.withColumns({"quotes": quotes, "odd": odd})

    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(
        F.sum("quotes").alias("quotes"), F.count_if(F.col("odd") == 0).alias("even_lines"), F.count_if(F.col("odd") == 1).alias("odd_lines")
    )
    # a block that starts inside quotes has its records begin after an odd number of quotes
    blocks = blocks.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    begun = F.when(F.col("inside") == 0, F.col("even_lines")).otherwise(F.col("odd_lines"))
    blocks = blocks.select("file", "block", "inside", F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("before"))

    begins = F.sum((F.col("odd") == F.col("inside")).cast("long")).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    numbered = lines.join(blocks, ["file", "block"]).withColumn("number", F.col("before") + begins)
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    text = F.regexp_replace(F.array_join(F.transform(parts, lambda x: x["value"]), "\n"), r"\r\z", "")
    return numbered.groupBy("file", "number").agg(text.alias("record"))


def read_large_csv(spark: SparkSession, files: Sequence[str], schema: StructType, options: Mapping[str, str]) -> DataFrame:
    """The rows of headered CSV files with the columns of ``schema``, read by many tasks each.

    Rows equal those of Spark's own reader with the same options, in no fixed order.
    """
    records = csv_records(spark, files).where((F.col("number") > 1) & (F.col("record") != ""))
    parser = {name: value for name, value in options.items() if name not in ("header", "inferSchema")}
    return records.select(F.from_csv("record", F.lit(schema.toDDL()), parser).alias("row")).select("row.*")
