"""Tags seen per city and day, and the tag counts derived from them.

Each function takes the enriched key counts (lines per day, city id and
tag-list id, with city and tags attached), never the raw lines, so the work
after the first aggregation does not grow with the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def city_day_tags(keys: DataFrame) -> DataFrame:
    """city, day, tags: the sorted set of tags of each (city, day) group.

    A null city is a group of its own; a group whose lines carry no tags
    keeps an empty set.
    """
    return (
        keys.select("city", "day", F.explode_outer("tags").alias("tag"))
        .groupBy("city", "day")
        .agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    )


def unique_tags(keys: DataFrame) -> DataFrame:
    """tag: the distinct tags that accepted lines refer to."""
    return keys.select(F.explode("tags").alias("tag")).distinct()


def tag_occurrences(enriched: DataFrame) -> DataFrame:
    """One row per element of each enriched line's tags, with its position."""
    return enriched.select(
        "log_file", "line_no",
        F.posexplode("tags").alias("pos", "tag"),
        "day", "city",
    ).select("log_file", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "day", "city", "tag")


def _distinct_tag_rows(keys: DataFrame) -> DataFrame:
    # A line counts once per tag even when its list repeats the tag.
    return keys.select("city", "day", "lines", F.explode(F.array_distinct("tags")).alias("tag"))


def city_day_tag_counts(keys: DataFrame) -> DataFrame:
    """city, day, tag, lines: accepted lines of the group holding the tag."""
    return (
        _distinct_tag_rows(keys)
        .groupBy("city", "day", "tag")
        .agg(F.sum("lines").alias("lines"))
    )


def tag_day_counts(keys: DataFrame) -> DataFrame:
    """tag, day, lines, cities: lines of the day carrying the tag and the
    number of distinct known cities they came from."""
    return (
        _distinct_tag_rows(keys)
        .groupBy("tag", "day")
        .agg(F.sum("lines").alias("lines"), F.count_distinct("city").alias("cities"))
    )


def city_day_activity(keys: DataFrame) -> DataFrame:
    """city, day, lines, untagged, tag_lists, distinct_tags per group."""
    rows = keys.select(
        "city", "day", "lines", "tags_id",
        F.posexplode_outer(F.array_distinct("tags")).alias("pos", "tag"),
    )
    first_row = F.col("pos").isNull() | (F.col("pos") == 0)
    return rows.groupBy("city", "day").agg(
        F.sum(F.when(first_row, F.col("lines")).otherwise(0)).alias("lines"),
        F.sum(F.when(F.col("pos").isNull(), F.col("lines")).otherwise(0)).alias("untagged"),
        F.count_distinct("tags_id").alias("tag_lists"),
        F.count_distinct("tag").alias("distinct_tags"),
    )


def approx_distinct_tags_by_city_day(keys: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """city, day, tags_estimate: HyperLogLog sketch estimate of each group's
    distinct tags.

    The sketch keeps exact coupons while a group is small and a fixed-size
    register array (2^lg_config_k entries, relative error about
    1.04 / 2^(lg_config_k / 2)) beyond that, so small groups come out exact
    and large ones within a fraction of a percent.  A group without tags
    estimates 0."""
    return (
        keys.select("city", "day", F.explode_outer("tags").alias("tag"))
        .groupBy("city", "day")
        # The sketch skips empty strings, and '' is a tag, so every tag is
        # prefixed before it is counted.
        .agg(F.hll_sketch_agg(F.concat(F.lit("#"), F.col("tag")), lg_config_k).alias("_sketch"),
             F.count("tag").alias("_n"))
        .select("city", "day", F.when(F.col("_n") == 0, F.lit(0)).otherwise(
            F.hll_sketch_estimate("_sketch")).cast("bigint").alias("tags_estimate"))
    )


def merge_city_day_tags(stored: DataFrame, batch_sets: DataFrame) -> DataFrame:
    """New values of the groups that a batch changes: the union of the stored
    set and the batch's set.  Groups that gain no tag are absent, so writing
    the result as changes leaves them untouched."""
    s = stored.select(F.col("city").alias("_s_city"), F.col("day").alias("_s_day"),
                      F.col("tags").alias("_s_tags"))
    on = F.col("city").eqNullSafe(F.col("_s_city")) & (F.col("day") == F.col("_s_day"))
    merged = F.array_sort(F.array_distinct(F.concat(
        F.coalesce(F.col("_s_tags"), F.array().cast("array<string>")), F.col("tags"))))
    return (batch_sets.join(s, on, "left").select("city", "day", merged.alias("tags"), "_s_tags")
            .where(~F.col("tags").eqNullSafe(F.col("_s_tags"))).drop("_s_tags"))
