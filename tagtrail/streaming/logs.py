"""Streaming jobs over the bid log: ingest, unique tags, city-day tag sets.

The dictionaries are static lookup tables joined to the stream by
broadcast; the stream's progress and operator state live in each job's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tagtrail.operators.enrich import attach_city, attach_tags, enriched_logs
from tagtrail.sources.logs import classify_log_lines, log_rejects, parsed_logs
from tagtrail.streaming.common import current_rows, read_batches, run_to_end, write_batch

def ingest_logs(lines: DataFrame, tag_dict: DataFrame, city_dict: DataFrame, folder: str) -> StreamingQuery:
    """Append accepted lines, enriched, to ``<folder>/enriched`` and rejected
    lines with their reason to ``<folder>/rejects``.

    Each micro-batch replaces its own batch folder, so a batch run again
    after a restart leaves every line exactly once."""
    tags = tag_dict
    cities = city_dict

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_log_lines(batch).persist()
        ok = classified.where(F.col("reason").isNull()).select(
            "log_file", "line_no", "day", "city_id", "tags_id")
        write_batch(enriched_logs(ok, tags, cities), f"{folder}/enriched", batch_id)
        bad = classified.where(F.col("reason").isNotNull()).select("log_file", "line_no", "value", "reason")
        write_batch(bad, f"{folder}/rejects", batch_id)
        classified.unpersist()

    return run_to_end(lines.writeStream.foreachBatch(write), f"{folder}/checkpoint")


def ingested_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched log table written by ingest_logs."""
    schema = StructType([
        StructField("log_file", StringType()), StructField("line_no", LongType()),
        StructField("day", StringType()), StructField("city", StringType()),
        StructField("tags", ArrayType(StringType())),
    ])
    return read_batches(spark, f"{folder}/enriched", schema).drop("batch_id")


def stream_tags(lines: DataFrame, tag_dict: DataFrame) -> DataFrame:
    """The distinct tags of accepted lines, each emitted once, as a stream."""
    keys = parsed_logs(lines).select("tags_id")
    return (
        keys.join(tag_dict, "tags_id")
        .select(F.explode("tags").alias("tag"))
        .dropDuplicates(["tag"])
    )


def unique_tags_stream(lines: DataFrame, tag_dict: DataFrame, folder: str) -> StreamingQuery:
    """Append each newly seen tag once to ``<folder>/tags``."""
    writer = (
        stream_tags(lines, tag_dict).writeStream.outputMode("append")
        .format("parquet").option("path", f"{folder}/tags")
    )
    return run_to_end(writer, f"{folder}/checkpoint")


def streamed_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The tags written by unique_tags_stream."""
    schema = StructType([StructField("tag", StringType())])
    return spark.read.schema(schema).parquet(f"{folder}/tags")


def city_day_tags_stream(lines: DataFrame, tag_dict: DataFrame, city_dict: DataFrame,
                         folder: str) -> list[StreamingQuery]:
    """Maintain the tag set of every (city, day) while lines arrive.

    The sets are streaming aggregation state (no watermark, so late lines
    are never dropped); every micro-batch writes the groups it changed to
    ``<folder>/changes``.  Rejected lines go to ``<folder>/rejects``."""
    keys = parsed_logs(lines).select("day", "city_id", "tags_id")
    enriched = attach_city(attach_tags(keys, tag_dict), city_dict)
    sets = (
        enriched.select("city", "day", F.explode_outer("tags").alias("tag"))
        .groupBy("city", "day")
        .agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    )
    main = run_to_end(
        sets.writeStream.outputMode("update").foreachBatch(
            lambda df, batch_id: write_batch(df, f"{folder}/changes", batch_id, ["city", "day"])),
        f"{folder}/checkpoint",
    )
    rejects = run_to_end(
        log_rejects(lines).writeStream.outputMode("append").format("parquet")
        .option("path", f"{folder}/rejects"),
        f"{folder}/rejects_checkpoint",
    )
    return [main, rejects]


def streamed_city_day_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The city-day tag table kept by city_day_tags_stream."""
    schema = StructType([
        StructField("city", StringType()), StructField("day", StringType()),
        StructField("tags", ArrayType(StringType())),
    ])
    return current_rows(read_batches(spark, f"{folder}/changes", schema), ["city", "day"])
