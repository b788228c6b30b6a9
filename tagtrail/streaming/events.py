"""Streaming jobs over the reply pages and the reports derived from them.

The event catalog is streaming aggregation state: per event the winning
version (latest fetch, then greatest page_id, then smallest position) and
the set of requests that listed it, so pages may arrive in any order.
Attendance is a streaming de-duplication.  The event summary and the
attendee ranking depend on several streams and can move rows between
groups, which streaming aggregation cannot retract; they are refreshed
from the maintained matched pairs after every micro-batch, touching only
the groups and people a batch concerns, and stored as changes.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType, TimestampType

from tagtrail.operators import attendees as att
from tagtrail.operators import catalog as cat
from tagtrail.operators import matching, summary
from tagtrail.schemas import WORD_COUNT
from tagtrail.session import materialize, temporary_tables
from tagtrail.sources.replies import (
    classify_attendee_pages,
    classify_search_pages,
    decode_attendee_replies,
    decode_search_replies,
)
from tagtrail.streaming.common import current_rows, next_batch_id, read_batches, run_to_end, write_batch
from tagtrail.streaming.logs import stream_tags
from tagtrail.streaming.top_people import TopPeople
from tagtrail.streaming.word_index import WordIndex

CATALOG = StructType([
    StructField("event_id", StringType()),
    StructField("name", StringType()),
    StructField("description", StringType()),
    StructField("attending_count", LongType()),
    StructField("place_city", StringType()),
    StructField("start_time", TimestampType()),
    StructField("fetched_at", TimestampType()),
    StructField("requests", LongType()),
])

ATTENDANCE = StructType([
    StructField("event_id", StringType()),
    StructField("user_id", StringType()),
    StructField("user_name", StringType()),
])

BAD_PAGE_COLUMNS = ["source", "page_id", "request_id", "request_key", "http_status", "reason"]


def catalog_updates(pages: DataFrame) -> DataFrame:
    """Streaming aggregation of decoded search pages into catalog rows."""
    decoded = decode_search_replies(pages)
    row = F.struct(*cat.EVENT_FIELDS, "fetched_at")
    return (
        decoded.groupBy("event_id")
        .agg(F.max_by(row, cat.version_order()).alias("_v"),
             F.collect_set("request_id").alias("_requests"))
        .select("event_id", "_v.*", F.size("_requests").cast("bigint").alias("requests"))
    )


AfterBatch = Callable[[str, DataFrame, int, Callable[[], None]], None]


def _store(after_batch: AfterBatch | None, source: str, df: DataFrame, batch_id: int,
           store: Callable[[], None]) -> None:
    if after_batch is None:
        store()
    else:
        after_batch(source, df, batch_id, store)


def _quarantine(classified: DataFrame, folder: str, name: str) -> StreamingQuery:
    bad = classified.where(F.col("reason").isNotNull()).select(*BAD_PAGE_COLUMNS)
    return run_to_end(
        bad.writeStream.outputMode("append").format("parquet").option("path", f"{folder}/{name}"),
        f"{folder}/{name}_checkpoint",
    )


def event_catalog_stream(pages: DataFrame, folder: str,
                         after_batch: AfterBatch | None = None) -> list[StreamingQuery]:
    """Upsert the catalog from a stream of search pages.

    Changed catalog rows go to ``<folder>/catalog``; bad pages to
    ``<folder>/bad_search_pages``.  ``after_batch``, when given, is called
    with the source name, the batch, its number and its store function, and
    runs the store (see PairTracker)."""
    def write(df: DataFrame, batch_id: int) -> None:
        _store(after_batch, "catalog", df, batch_id, lambda: write_batch(df, f"{folder}/catalog", batch_id, ["event_id"]))

    main = run_to_end(catalog_updates(pages).writeStream.outputMode("update").foreachBatch(write),
                      f"{folder}/catalog_checkpoint")
    return [main, _quarantine(classify_search_pages(pages), folder, "bad_search_pages")]


def streamed_catalog(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The catalog kept by event_catalog_stream: the current one, or the one
    that micro-batch ``before`` found."""
    versions = read_batches(spark, f"{folder}/catalog", CATALOG)
    if before is not None:
        versions = versions.where(F.col("batch_id") < before)
    return current_rows(versions, ["event_id"])


def attendance_stream(pages: DataFrame, folder: str,
                      after_batch: AfterBatch | None = None) -> list[StreamingQuery]:
    """Store each (event, person) once from a stream of attendee pages.

    New triples go to ``<folder>/attendance``; bad pages to
    ``<folder>/bad_attendee_pages``."""
    triples = decode_attendee_replies(pages).select("event_id", "user_id", "user_name").dropDuplicates()

    def write(df: DataFrame, batch_id: int) -> None:
        _store(after_batch, "attendance", df, batch_id, lambda: write_batch(df, f"{folder}/attendance", batch_id,
                                                                    ["event_id", *att.PERSON]))

    main = run_to_end(triples.writeStream.outputMode("append").foreachBatch(write),
                      f"{folder}/attendance_checkpoint")
    return [main, _quarantine(classify_attendee_pages(pages), folder, "bad_attendee_pages")]


def streamed_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """The attendance triples written by attendance_stream."""
    return read_batches(spark, f"{folder}/attendance", ATTENDANCE).drop("batch_id")


def tag_stream(lines: DataFrame, tag_dict: DataFrame, folder: str,
               after_batch: AfterBatch | None = None) -> StreamingQuery:
    """Store each newly seen tag once in ``<folder>/tags``."""
    def write(df: DataFrame, batch_id: int) -> None:
        _store(after_batch, "tags", df, batch_id, lambda: write_batch(df, f"{folder}/tags", batch_id, ["tag"]))

    return run_to_end(stream_tags(lines, tag_dict).writeStream.outputMode("append").foreachBatch(write),
                      f"{folder}/tags_checkpoint")


def stored_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The tags written by tag_stream."""
    schema = StructType([StructField("tag", StringType())])
    return read_batches(spark, f"{folder}/tags", schema).drop("batch_id")


def write_diff(spark: SparkSession, root: str, keys: list[str], schema: StructType, new: DataFrame) -> None:
    """Store the rows of ``new`` that differ from the current table under
    ``root``, and a deleted marker for keys that are no longer in it."""
    stored = read_batches(spark, root, schema)
    old = current_rows(stored, keys, deleted="deleted")
    values = [c for c in new.columns if c not in keys]
    joined = old.alias("o").join(new.alias("n"), keys, "full")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    gone = F.col(f"n.{values[0]}").isNull() & F.col(f"o.{values[0]}").isNotNull()
    changes = joined.where(~same).select(
        *keys,
        *[F.when(gone, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in values],
        gone.alias("deleted"),
    )
    write_batch(changes, root, next_batch_id(spark, root), keys, "deleted")


PAIRS = StructType([
    StructField("tag", StringType()),
    StructField("event_id", StringType()),
    StructField("deleted", BooleanType()),
])


class PairTracker:
    """Keeps the matched (tag, event) pairs of a streaming job current.

    New tags find their events in a stored word index; events whose version
    changed are indexed and matched again against all tags.  Added and removed pairs
    are stored as a change table.  Subclasses update their report from
    those changes.  Stores and updates run under one lock, so an update
    never sees a batch being written.  Every update is computed from the
    stored inputs and from the catalog as the micro-batch found it, so a batch
    that is repeated after a stop leads to the same report."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.report = f"{folder}/report"
        self.index = WordIndex(spark, f"{folder}/words")
        self.lock = threading.Lock()

    def pairs(self) -> DataFrame:
        return current_rows(read_batches(self.spark, f"{self.folder}/pairs", PAIRS), ["tag", "event_id"],
                            deleted="deleted")

    def events(self) -> DataFrame:
        return cat.normalized_events(streamed_catalog(self.spark, self.folder))

    def __call__(self, source: str, batch: DataFrame, batch_id: int, store: Callable[[], None]) -> None:
        with self.lock:
            # The batch is read several times; keep it instead of re-running
            # the micro-batch for each read.
            batch = batch.persist()
            with temporary_tables(self.spark):
                self._apply(source, batch, batch_id, store)
            batch.unpersist()

    def _apply(self, source: str, batch: DataFrame, batch_id: int, store: Callable[[], None]) -> None:
        if source == "tags":
            store()
            touched = materialize(self.index.match(batch))
            delta = touched.withColumn("deleted", F.lit(False))
            changed, old_groups = touched.select("event_id").distinct(), None
        elif source == "catalog":
            changed = batch.select("event_id").distinct()
            before = materialize(self.pairs().join(changed, "event_id", "left_semi").select("tag", "event_id"))
            store()
            found = cat.normalized_events(streamed_catalog(self.spark, self.folder, batch_id)).join(
                changed, "event_id", "left_semi")
            old_groups = matching.match_pairs(stored_tags(self.spark, self.folder), found).join(
                found, "event_id").select("tag", "city", "day")
            now = self.events().join(changed, "event_id", "left_semi")
            self.index.update(batch_id, found, now)
            touched = materialize(matching.match_pairs(stored_tags(self.spark, self.folder), now))
            added = touched.join(before, ["tag", "event_id"], "left_anti")
            gone = before.join(touched, ["tag", "event_id"], "left_anti")
            delta = added.withColumn("deleted", F.lit(False)).unionByName(
                gone.withColumn("deleted", F.lit(True)))
        else:
            store()
            self.on_other(source, batch)
            return
        write_batch(delta, f"{self.folder}/pairs", next_batch_id(self.spark, f"{self.folder}/pairs"),
                    ["tag", "event_id"], "deleted")
        self.on_pairs(changed, touched, old_groups)

    def on_pairs(self, changed: DataFrame, touched: DataFrame, old_groups: DataFrame | None) -> None:
        """React to stored pairs; ``changed`` holds the events whose pairs may
        differ and ``touched`` every current pair of the batch's new tags or
        changed events."""

    def on_other(self, source: str, batch: DataFrame) -> None:
        """React to a stored batch of another input."""


class SummaryMaintainer(PairTracker):
    """Keeps the event summary current by recomputing only the groups that
    a micro-batch touches: the groups of new tags' pairs and the old and new
    groups of changed events.  Those groups are recomputed from the pairs
    and the catalog as they are after the batch; a group left without pairs
    is removed, so an event that moves to another city or day, or stops
    matching a tag, leaves its old group."""

    def current(self) -> DataFrame:
        return current_rows(read_batches(self.spark, self.report, SUMMARY), ["tag", "city", "day"],
                            deleted="deleted")

    def on_pairs(self, changed: DataFrame, touched: DataFrame, old_groups: DataFrame | None) -> None:
        events = self.events()
        groups = touched.join(events, "event_id").select("tag", "city", "day")
        if old_groups is not None:
            groups = groups.unionByName(old_groups)
        groups = groups.distinct()
        matched = (
            self.pairs().join(events, "event_id")
            .join(groups, ["tag", "city", "day"], "left_semi")
            .select(*matching.TAG_EVENT_COLUMNS)
        )
        catalog = streamed_catalog(self.spark, self.folder).join(
            matched.select("event_id").distinct(), "event_id", "left_semi")
        fresh = summary.event_summary(matched, summary.event_word_counts(catalog))
        removed = groups.join(fresh, ["tag", "city", "day"], "left_anti").select(
            "tag", "city", "day", F.lit(None).cast("bigint").alias("total_attending"),
            F.lit(None).cast(ArrayType(WORD_COUNT)).alias("top_words"), F.lit(True).alias("deleted"))
        changes = fresh.withColumn("deleted", F.lit(False)).unionByName(removed)
        write_batch(changes, self.report, next_batch_id(self.spark, self.report), ["tag", "city", "day"], "deleted")


COUNTS = StructType([
    StructField("user_id", StringType()),
    StructField("user_name", StringType()),
    StructField("count", LongType()),
    StructField("deleted", BooleanType()),
])


class RankingMaintainer(PairTracker):
    """Keeps per-person counts and the top-n ranking current.

    A person's count is the sum, over the events they attend, of the number
    of tags matching the event.  Changed pairs change an event's number of
    tags, and new attendance triples add events to people; only the people
    concerned are counted anew, as a change table.  The ranking comes from
    them and a short list of candidates, and is stored when it changes."""

    def __init__(self, spark: SparkSession, folder: str, n: int = att.TOP_N):
        super().__init__(spark, folder)
        self.n = n
        self.counts_root = f"{folder}/counts"
        self.top = TopPeople(spark, f"{folder}/top-people", n)

    def counts(self) -> DataFrame:
        return current_rows(read_batches(self.spark, self.counts_root, COUNTS), att.PERSON, deleted="deleted")

    def current(self) -> DataFrame:
        return current_rows(read_batches(self.spark, self.report, RANKED), ["rank"], deleted="deleted")

    def on_pairs(self, changed: DataFrame, touched: DataFrame, old_groups: DataFrame | None) -> None:
        attendance = streamed_attendance(self.spark, self.folder)
        self._recount(attendance.join(changed, "event_id", "left_semi"))

    def on_other(self, source: str, batch: DataFrame) -> None:
        self._recount(batch)

    def _recount(self, attendance: DataFrame) -> None:
        """Count anew for everybody in ``attendance``, from all stored pairs."""
        people = materialize(attendance.select(*att.PERSON).distinct())
        tags = self.pairs().groupBy("event_id").agg(F.count(F.lit(1)).alias("_k"))
        same_person = (F.col("a.user_id") == F.col("p.user_id")) & F.col("a.user_name").eqNullSafe(
            F.col("p.user_name"))
        theirs = streamed_attendance(self.spark, self.folder).alias("a").join(
            people.alias("p"), same_person, "left_semi")
        new = materialize(theirs.join(tags, "event_id", "left").groupBy(*att.PERSON)
                          .agg(F.coalesce(F.sum("_k"), F.lit(0)).cast("bigint").alias("count"))
                          .withColumn("deleted", F.col("count") == 0))
        write_batch(new, self.counts_root, next_batch_id(self.spark, self.counts_root), att.PERSON, "deleted")
        write_diff(self.spark, self.report, ["rank"], RANKED, self.top.update(new, self.counts))


SUMMARY = StructType([
    StructField("tag", StringType()),
    StructField("city", StringType()),
    StructField("day", StringType()),
    StructField("total_attending", LongType()),
    StructField("top_words", ArrayType(WORD_COUNT)),
    StructField("deleted", BooleanType()),
])

RANKED = StructType([
    StructField("rank", LongType()),
    StructField("user_id", StringType()),
    StructField("user_name", StringType()),
    StructField("count", LongType()),
    StructField("deleted", BooleanType()),
])


def event_words_job(spark: SparkSession, pages: DataFrame, folder: str) -> tuple[list[StreamingQuery], WordIndex]:
    """Keep the index from words to events current while search pages arrive."""
    index = WordIndex(spark, f"{folder}/words")

    def after_batch(source: str, batch: DataFrame, batch_id: int, store: Callable[[], None]) -> None:
        batch = batch.persist()
        store()
        before = streamed_catalog(spark, folder, batch_id).join(batch, "event_id", "left_semi")
        index.update(batch_id, before, batch)
        batch.unpersist()

    return event_catalog_stream(pages, folder, after_batch), index


def event_summary_job(spark: SparkSession, lines: DataFrame, tag_dict: DataFrame,
                      pages: DataFrame, folder: str) -> tuple[list[StreamingQuery], SummaryMaintainer]:
    """Keep the event summary current while log lines and search pages arrive."""
    maintainer = SummaryMaintainer(spark, folder)
    queries = [tag_stream(lines, tag_dict, folder, maintainer)]
    queries += event_catalog_stream(pages, folder, maintainer)
    return queries, maintainer


def frequent_attendees_job(spark: SparkSession, lines: DataFrame, tag_dict: DataFrame,
                           search_pages: DataFrame, attendee_pages: DataFrame,
                           folder: str) -> tuple[list[StreamingQuery], RankingMaintainer]:
    """Keep the top-20 attendee ranking current while log lines, search pages
    and attendee pages arrive."""
    maintainer = RankingMaintainer(spark, folder)
    queries = [tag_stream(lines, tag_dict, folder, maintainer)]
    queries += event_catalog_stream(search_pages, folder, maintainer)
    queries += attendance_stream(attendee_pages, folder, maintainer)
    return queries, maintainer


__all__ = [
    "attendance_stream",
    "event_catalog_stream",
    "event_summary_job",
    "event_words_job",
    "frequent_attendees_job",
    "streamed_attendance",
    "streamed_catalog",
    "stored_tags",
    "PairTracker",
    "RankingMaintainer",
    "SummaryMaintainer",
]
