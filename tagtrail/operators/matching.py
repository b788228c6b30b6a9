"""Matching tags to catalog events by their words.

A tag matches an event when every word of the tag occurs among the words of
the event's name and description.  The match is an equi-join on words: the
tag words (bounded by the tag vocabulary, so broadcast after a size check)
meet the distinct words of each event, and a (tag, event) pair is kept when
the number of its matched words equals the tag's number of words.  No pair
of tag and event is ever compared outside a shared word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.text import UNKNOWN_CITY, DEFAULT_DAY, words

TAG_EVENT_COLUMNS = ["tag", "event_id", "name", "description", "attending_count", "city", "day"]
EVENT_STRUCT_FIELDS = ["event_id", "name", "description", "attending_count", "city", "day"]


def tag_words(tags: DataFrame) -> DataFrame:
    """tag, word, n_words: the distinct lower-cased words of each tag."""
    w = F.array_distinct(words(F.col("tag")))
    return (
        tags.select("tag", w.alias("_w"))
        .where(F.size("_w") > 0)
        .select("tag", F.explode("_w").alias("word"), F.size("_w").alias("n_words"))
    )


def event_words(events: DataFrame) -> DataFrame:
    """event_id, word: the distinct words of each event's name and description."""
    text = F.concat_ws(" ", F.col("name"), F.col("description"))
    return events.select("event_id", F.explode(F.array_distinct(words(text))).alias("word"))


def match_pairs(tags: DataFrame, events: DataFrame) -> DataFrame:
    """tag, event_id for every tag whose words all occur in the event."""
    return match_words(tag_words(tags), event_words(events))


def match_words(wanted: DataFrame, held: DataFrame) -> DataFrame:
    """tag, event_id where all of a tag's words (see tag_words) are among the
    event's (event_id, word)."""
    return (
        held.select("event_id", "word")
        .join(wanted, "word")
        .groupBy("tag", "event_id", "n_words")
        .agg(F.count(F.lit(1)).alias("_hits"))
        .where(F.col("_hits") == F.col("n_words"))
        .select("tag", "event_id")
    )


def tag_events(tags: DataFrame, events: DataFrame) -> DataFrame:
    """One row per matching (tag, event) with the event's normalized fields.

    ``events`` is the normalized catalog (see catalog.normalized_events).
    """
    return match_pairs(tags, events).join(events, "event_id").select(*TAG_EVENT_COLUMNS)


def events_by_tag(tags: DataFrame, matched: DataFrame) -> DataFrame:
    """tag, events: each tag's matched events as structs sorted by event_id,
    an empty array for a tag without matches."""
    nested = matched.groupBy("tag").agg(
        F.array_sort(F.collect_list(F.struct(*EVENT_STRUCT_FIELDS))).alias("events"))
    empty = F.array().cast(nested.schema["events"].dataType)
    return tags.join(nested, "tag", "left").select(
        "tag", F.coalesce(F.col("events"), empty).alias("events"))


def flatten_events(nested: DataFrame) -> DataFrame:
    """Unnest events_by_tag back to one row per (tag, event)."""
    return nested.select("tag", F.inline("events")).select(*TAG_EVENT_COLUMNS)


def tag_match_counts(tags: DataFrame, matched: DataFrame) -> DataFrame:
    """tag, events, unknown_city, undated, attending for every tag."""
    counts = matched.groupBy("tag").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("city") == UNKNOWN_CITY, 1)).alias("unknown_city"),
        F.count(F.when(F.col("day") == DEFAULT_DAY, 1)).alias("undated"),
        F.sum("attending_count").alias("attending"),
    )
    zero = F.lit(0).cast("bigint")
    return tags.join(counts, "tag", "left").select(
        "tag",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ["events", "unknown_city", "undated", "attending"]],
    )


def service_pairs(tags: DataFrame, decoded_search: DataFrame) -> DataFrame:
    """tag, event_id: distinct pairs the search service returned for a tag
    that the logs refer to (request key equal to the tag, case included)."""
    pairs = decoded_search.select(F.col("request_key").alias("tag"), "event_id").distinct()
    return pairs.join(tags, "tag", "left_semi")


def search_match_audit(tags: DataFrame, decoded_search: DataFrame, matched: DataFrame) -> DataFrame:
    """tag, event_id, by_service, by_rule over the union of both pair sets."""
    svc = service_pairs(tags, decoded_search).withColumn("by_service", F.lit(True))
    rule = matched.select("tag", "event_id").withColumn("by_rule", F.lit(True))
    return svc.join(rule, ["tag", "event_id"], "full").select(
        "tag", "event_id",
        F.coalesce("by_service", F.lit(False)).alias("by_service"),
        F.coalesce("by_rule", F.lit(False)).alias("by_rule"),
    )


def unknown_city_events(matched: DataFrame) -> DataFrame:
    """Matched events whose city is exactly 'Unknown'."""
    return matched.where(F.col("city") == UNKNOWN_CITY)
