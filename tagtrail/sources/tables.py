"""Reading the stored inputs with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrail.schemas import INPUT_SCHEMAS
from tagtrail.session import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the input's declared schema.

    Declaring the schema skips inference and fixes the column types the
    parsers rely on; Parquet still prunes columns and pushes filters.
    """
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (log_file, line_no, value), line_no 1-based per file.

    Large files are split across tasks.  The lines are written once as a table,
    each with its file, the byte offset of its split and an increasing id within
    the task, so the text is read once and the splits can't change between two
    passes.  The number of lines before each split comes from a small per-split
    count table, so numbering needs no sort of the lines themselves.
    """
    lines = materialize(
        spark.read.text(path)
        .select(
            F.col("_metadata.file_path").alias("log_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_row"),
            F.col("value"),
        )
    )
    splits = lines.groupBy("log_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")
    )
    before = Window.partitionBy("log_file").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (
        lines.join(F.broadcast(splits.select("log_file", "_block", "_offset", "_first")),
                   ["log_file", "_block"])
        .select(
            "log_file",
            (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast(T.LongType()).alias("line_no"),
            "value",
        )
    )
