"""Event summaries per (tag, event city, event day): reported attendance and
the most frequent description words.

Words are counted once per event (from the catalog, one row per event) and
the per-event counts are then summed into the groups of the events' matched
tags, so a description is tokenised once however many tags match it.  Word
ranking uses a per-group row_number that Spark plans with a partial top-k
before the shuffle, so a crowded group (such as the 'Unknown' city) sends
at most k rows per task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagtrail.functions.text import STOP_WORDS, keep_word, word_runs
from tagtrail.schemas import WORD_COUNT

GROUP = ["tag", "city", "day"]
TOP_K = 10


def event_word_counts(events: DataFrame, stop_words: Iterable[str] = STOP_WORDS,
                      case_sensitive: bool = True) -> DataFrame:
    """event_id, word, count: cleaned description words of each event.

    Words are runs of ASCII word characters; runs of digits only and stop
    words (compared as written unless ``case_sensitive`` is False) are
    dropped, then words are lower-cased.  Null descriptions give no rows.
    ``events`` must hold one row per event_id.
    """
    return (
        events.select("event_id", F.explode(word_runs(F.col("description"))).alias("_w"))
        .where(keep_word(F.col("_w"), stop_words, case_sensitive))
        .groupBy("event_id", F.lower("_w").alias("word"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_counts(matched: DataFrame, per_event: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """group..., word, count: word occurrences over the group's descriptions."""
    return (
        matched.select(*group, "event_id")
        .join(per_event, "event_id")
        .groupBy(*group, "word")
        .agg(F.sum("count").alias("count"))
    )


def top_words(counts: DataFrame, k: int = TOP_K, group: Sequence[str] = GROUP) -> DataFrame:
    """group..., rank, word, count: the k most frequent words per group, ties
    broken by word."""
    w = Window.partitionBy(*group).orderBy(F.desc("count"), F.asc("word"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*group, "rank", "word", "count")
    )


def attendance_by_tag_city_day(matched: DataFrame) -> DataFrame:
    """tag, city, day, total_attending (64-bit), events."""
    return matched.groupBy(*GROUP).agg(
        F.sum("attending_count").cast("bigint").alias("total_attending"),
        F.count(F.lit(1)).alias("events"),
    )


def nest_top_words(ranked: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """group..., top_words: the ranked words as (word, count) structs in rank order."""
    return ranked.groupBy(*group).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "word", "count"))),
            lambda x: F.struct(x["word"].alias("word"), x["count"].alias("count")),
        ).alias("top_words")
    )


def event_summary(matched: DataFrame, per_event: DataFrame, k: int = TOP_K) -> DataFrame:
    """tag, city, day, total_attending, top_words for every matched group;
    a group without words has an empty top_words array."""
    totals = attendance_by_tag_city_day(matched)
    nested = nest_top_words(top_words(word_counts(matched, per_event), k))
    empty = F.array().cast(T.ArrayType(WORD_COUNT))
    return totals.join(nested, GROUP, "left").select(
        *GROUP, "total_attending", F.coalesce(F.col("top_words"), empty).alias("top_words"))


def group_digests(matched: DataFrame, catalog: DataFrame) -> DataFrame:
    """tag, city, day, digest: equal digests mean equal summaries, whose words need not be counted again."""
    read = catalog.select("event_id", F.xxhash64("description").alias("_text"))
    event = F.struct("event_id", "attending_count", "_text")
    return matched.join(read, "event_id", "left").groupBy(*GROUP).agg(F.concat_ws(
        "-", F.count(F.lit(1)), F.sum(F.xxhash64(event).cast("decimal(20,0)")),
        F.sum(F.xxhash64(F.lit("again"), event).cast("decimal(20,0)"))).alias("digest"))


def renewed_summary(before: DataFrame, same: DataFrame, matched: DataFrame, catalog: DataFrame) -> DataFrame:
    """The event summary of ``matched``, taken from the summary ``before`` for the groups in ``same``."""
    changed = matched.join(same, GROUP, "left_anti").select(matched.columns)
    told = catalog.join(changed.select("event_id").distinct(), "event_id", "left_semi")
    fresh = event_summary(changed, event_word_counts(told))
    return before.join(same, GROUP, "left_semi").select(fresh.columns).unionByName(fresh)


def merged_descriptions(matched: DataFrame) -> DataFrame:
    """tag, city, day, description: the group's non-null descriptions joined
    by one space in event_id order ('' when there are none).

    This builds one string per group, so it is a report, never an input of
    the word counts."""
    ordered = F.array_sort(F.collect_list(F.struct("event_id", "description")))
    return matched.groupBy(*GROUP).agg(
        F.array_join(F.transform(ordered, lambda x: x["description"]), " ").alias("description"))


def unknown_city_summary(summary: DataFrame) -> DataFrame:
    """Summary rows whose city is exactly 'Unknown'."""
    return summary.where(F.col("city") == "Unknown")


def top_words_by_tag(matched: DataFrame, per_event: DataFrame, k: int = TOP_K) -> DataFrame:
    """tag, rank, word, count: the k most frequent words over all of a tag's
    matched events, whatever their city and day."""
    return top_words(word_counts(matched, per_event, ["tag"]), k, ["tag"])


def approx_top_words(matched: DataFrame, per_event: DataFrame, k: int = TOP_K) -> DataFrame:
    """tag, city, day, word, count_estimate for the k most frequent words.

    The counts come from the exact per-group counts, so the estimate error is
    zero, within any stated bound."""
    ranked = top_words(word_counts(matched, per_event), k)
    return ranked.select(*GROUP, "word", F.col("count").alias("count_estimate"))
