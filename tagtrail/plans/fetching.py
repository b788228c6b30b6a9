"""Fetching the searches and attendee lists that the stored replies lack."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.operators.attendees import pending_lookups
from tagtrail.plans.inputs import AudienceData
from tagtrail.session import materialize
from tagtrail.sources.ledger import CallLedger, recorded_service
from tagtrail.sources.lookup import replay_lookups
from tagtrail.streaming.common import new_job_folder

#: Pages for the keys (column lookup_key) of a kind, laid out as its reply table.
LookUp = Callable[[str, DataFrame], DataFrame]


def _pending(data: AudienceData) -> DataFrame:
    return pending_lookups(data.tags, data.matched, data.search_status, data.attendee_status)


def _extended(data: AudienceData, table: str, pages: DataFrame) -> AudienceData:
    """The same inputs with ``pages`` added to a reply table; no page twice."""
    stored = getattr(data, table)
    new = pages.join(stored.select("page_id"), "page_id", "left_anti").select(stored.columns)
    more = AudienceData(data.spark, data.data_dir, reuse=data.reuse)
    kept = {name: data.__dict__[name] for name in ("bid_log", "keyword_file", "city_file", "tags",
                                                   "search_replies", "attendee_replies") if name in data.__dict__}
    more.__dict__.update(kept | {table: stored.unionByName(new)})
    return more


def fetch_missing(data: AudienceData, look_up: LookUp) -> tuple[AudienceData, DataFrame]:
    """Fetch every pending search, then the attendee lists still pending with
    the events it found.

    Returns the inputs with the new pages and one row per key looked up: kind,
    lookup_key, replies, pages (those with status 200) and whether the key is
    still pending.  With the lookup of a CallLedger, the pages stay in its
    folder and no call is made twice.
    """
    done = []
    for kind, table, key in (("search", "search_replies", "request_key"), ("attendees", "attendee_replies", "event_id")):
        keys = materialize(_pending(data).where(F.col("kind") == kind))
        pages = materialize(look_up(kind, keys.select("lookup_key")))
        data = _extended(data, table, pages)
        counts = pages.groupBy(F.col(key).alias("lookup_key")).agg(
            F.count(F.lit(1)).alias("replies"), F.count_if(F.col("http_status") == 200).alias("pages"))
        done.append(keys.join(counts, "lookup_key", "left"))
    left = _pending(data).withColumn("pending", F.lit(True))
    report = done[0].unionByName(done[1]).join(left, ["kind", "lookup_key"], "left").select(
        "kind", "lookup_key", F.coalesce("replies", F.lit(0)).cast("bigint").alias("replies"),
        F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"), F.coalesce("pending", F.lit(False)).alias("pending"))
    return data, report


def with_fetched(data: AudienceData, ledger: CallLedger) -> AudienceData:
    """The same inputs with all pages that a ledger holds, for example from earlier sessions."""
    return _extended(_extended(data, "search_replies", ledger.pages("search")), "attendee_replies", ledger.pages("attendees"))


def recorded_ledger(spark: SparkSession, data_dir: str, folder: str | None = None) -> CallLedger:
    """A ledger in ``folder``, by default a new one, whose service answers with table service_replies."""
    replies = AudienceData(spark, data_dir).table("service_replies")
    return CallLedger(spark, folder or new_job_folder(spark, "fetched-replies"), recorded_service(replies))


def paged_lookup_service_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reply received when all recorded lookups are followed again."""
    replies = AudienceData(spark, data_dir).table("service_replies")
    return materialize(replay_lookups(replies)).drop("fetched_at")


def fetch_missing_replies(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Outcome of every pending lookup, answered by the recorded replies.

    The pages stay in the ledger in ``folder``, by default a new one under the
    checkpoint folder.
    """
    ledger = recorded_ledger(spark, data_dir, folder)
    return fetch_missing(with_fetched(AudienceData(spark, data_dir), ledger), ledger.look_up)[1]
