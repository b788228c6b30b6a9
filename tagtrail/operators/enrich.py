"""Attaching tag lists and city names to parsed log lines.

The dictionaries are small lookup tables; they are broadcast after a
measured size check, so the bid log is never shuffled for enrichment and a
hot city or tag-list id does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def empty_tags() -> F.Column:
    """An empty tag list."""
    return F.array().cast("array<string>")


def attach_tags(logs: DataFrame, tag_dict: DataFrame) -> DataFrame:
    """Add ``tags``: the dictionary list for tags_id, empty when absent."""
    joined = logs.join(tag_dict, "tags_id", "left")
    return joined.withColumn("tags", F.coalesce(F.col("tags"), empty_tags()))


def attach_city(logs: DataFrame, city_dict: DataFrame) -> DataFrame:
    """Add ``city``: the dictionary name for city_id, null when absent."""
    return logs.join(city_dict, "city_id", "left")


def enriched_logs(parsed: DataFrame, tag_dict: DataFrame, city_dict: DataFrame) -> DataFrame:
    """One row per accepted line: log_file, line_no, day, city, tags."""
    return (
        attach_city(attach_tags(parsed, tag_dict), city_dict)
        .select("log_file", "line_no", "day", "city", "tags")
    )


def log_key_counts(parsed: DataFrame) -> DataFrame:
    """Accepted lines counted per (day, city_id, tags_id).

    Every per-city, per-day or per-tag report of the log only depends on
    these three fields, so the bid log is reduced here first, with partial
    aggregation in every task.  The result is bounded by days times the two
    dictionary sizes, however large the log grows.
    """
    return parsed.groupBy("day", "city_id", "tags_id").agg(F.count(F.lit(1)).alias("lines"))


def enriched_key_counts(key_counts: DataFrame, tag_dict: DataFrame, city_dict: DataFrame) -> DataFrame:
    """log_key_counts with the tag list and city name attached."""
    return attach_city(attach_tags(key_counts, tag_dict), city_dict)
