"""What the events say about interests: events that suit a city, and tags
that draw the same people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.operators.attendees import PERSON
from tagtrail.session import materialize


def _city_name(c: Column) -> Column:
    """A city name as compared between logs and events; null when empty."""
    return F.nullif(F.lower(F.trim(c)), F.lit(""))


def city_event_guide(keys: DataFrame, matched: DataFrame, catalog: DataFrame) -> DataFrame:
    """city, rank, event_id, name, day, tags, log_lines: for each city the
    events held there whose tags its logs hold, most log lines first.

    ``keys`` are the enriched key counts, ``matched`` the (tag, event) matches
    and ``catalog`` gives each event's place.  Lines and events without a city
    take no part.
    """
    interest = (
        keys.select(_city_name(F.col("city")).alias("city"), "lines", F.explode(F.array_distinct("tags")).alias("tag"))
        .where(F.col("city").isNotNull())
        .groupBy("city", "tag")
        .agg(F.sum("lines").alias("lines"))
    )
    places = catalog.select("event_id", _city_name(F.col("place_city")).alias("city")).where(F.col("city").isNotNull())
    best_first = Window.partitionBy("city").orderBy(F.desc("log_lines"), "event_id")
    return (
        matched.select("tag", "event_id", "name", "day")
        .join(places, "event_id")
        .join(interest, ["city", "tag"])
        .groupBy("city", "event_id", "name", "day")
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"), F.sum("lines").alias("log_lines"))
        .select("city", F.row_number().over(best_first).cast("bigint").alias("rank"),
                "event_id", "name", "day", "tags", "log_lines")
    )


def similar_interests(matched: DataFrame, attended: DataFrame, most: int = 10) -> DataFrame:
    """tag, rank, similar_tag, common, similarity: for each tag the ``most``
    other tags whose events share the largest part of their people.

    Tags are compared in lower case.  People with the same set of tags are
    counted together before any two tags are paired, so the pairs grow with
    the variety of interests, not with the number of people.  Pairs are counted
    once for both directions and by numbers in place of the tags.
    """
    events = materialize(matched.select(F.lower("tag").alias("tag"), "event_id").distinct())
    # The numbers stay as written.
    names = materialize(events.select("tag").distinct().withColumn("id", F.monotonically_increasing_id()))
    people = events.join(names, "tag").join(attended, "event_id").groupBy(*PERSON).agg(F.sort_array(F.collect_set("id")).alias("ids"))
    # The sets are few bytes but make many pairs, so they are dealt to all cores.
    groups = (people.groupBy("ids").agg(F.count(F.lit(1)).alias("people"))
              .repartition(matched.sparkSession.sparkContext.defaultParallelism))
    # A tag paired with itself gives the size of its audience.
    counts = materialize(
        groups.select("people", "ids", F.posexplode("ids").alias("pos", "a"))
        .select("people", "a", F.explode(F.slice("ids", F.col("pos") + 1, F.size("ids"))).alias("b"))
        .groupBy("a", "b")
        .agg(F.sum("people").alias("common"))
    )
    sizes = counts.where("a = b").join(names, F.col("a") == F.col("id")).select("id", "tag", F.col("common").alias("size"))
    other_sizes = sizes.select(F.col("id").alias("b"), F.col("tag").alias("similar_tag"), F.col("size").alias("other_size"))
    pairs = counts.where("a != b")
    pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "common"))
    closest = Window.partitionBy("tag").orderBy(F.desc("similarity"), F.desc("common"), "similar_tag")
    return (
        pairs.join(sizes.withColumnRenamed("id", "a"), "a")
        .join(other_sizes, "b")
        .withColumn("similarity", F.col("common") / (F.col("size") + F.col("other_size") - F.col("common")))
        .withColumn("rank", F.row_number().over(closest))
        .where(F.col("rank") <= most)
        .select("tag", "rank", "similar_tag", "common", "similarity")
    )
