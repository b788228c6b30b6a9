"""The event catalog: one current row per event from decoded search pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.text import city_or_unknown, event_day

EVENT_FIELDS = ["name", "description", "attending_count", "place_city", "start_time"]
CATALOG_COLUMNS = ["event_id", *EVENT_FIELDS, "fetched_at", "requests"]


def version_order() -> F.Column:
    """Order of event versions: latest fetch, then greatest page_id, then
    smallest position on the page."""
    return F.struct("fetched_at", "page_id", (-F.col("pos")).alias("neg_pos"))


def latest_versions(decoded: DataFrame) -> DataFrame:
    """Winning version per event_id, fields kept whole from one row.

    Columns: event_id, the event fields, fetched_at and the version order
    key ``version``.
    """
    row = F.struct(*EVENT_FIELDS, "fetched_at", version_order().alias("version"))
    return (
        decoded.groupBy("event_id")
        .agg(F.max_by(row, version_order()).alias("_v"))
        .select("event_id", "_v.*")
    )


def event_catalog(decoded: DataFrame) -> DataFrame:
    """event_id, name, description, attending_count, place_city, start_time,
    fetched_at, requests: the latest version of every listed event and the
    number of distinct requests whose pages list it."""
    row = F.struct(*EVENT_FIELDS, "fetched_at")
    return (
        decoded.groupBy("event_id")
        .agg(
            F.max_by(row, version_order()).alias("_v"),
            F.count_distinct("request_id").alias("requests"),
        )
        .select("event_id", "_v.*", "requests")
    )


def upsert_catalog(stored: DataFrame, stored_pairs: DataFrame, decoded: DataFrame):
    """Merge newly decoded rows into a stored catalog.

    ``stored`` holds event_id, the event fields, fetched_at and ``version``;
    ``stored_pairs`` holds the (event_id, request_id) pairs already seen.
    Returns the merged (catalog, pairs).  An older version never replaces a
    newer one, so merging the same pages again changes nothing.
    """
    incoming = latest_versions(decoded)
    merged = (
        stored.unionByName(incoming)
        .groupBy("event_id")
        .agg(F.max_by(F.struct(*EVENT_FIELDS, "fetched_at", "version"), "version").alias("_v"))
        .select("event_id", "_v.*")
    )
    pairs = stored_pairs.unionByName(decoded.select("event_id", "request_id")).distinct()
    return merged, pairs


def catalog_from_versions(versions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Catalog rows from stored versions and (event_id, request_id) pairs."""
    requests = pairs.groupBy("event_id").agg(F.count(F.lit(1)).alias("requests"))
    return versions.join(requests, "event_id", "left").select(
        "event_id", *EVENT_FIELDS, "fetched_at",
        F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"))


def normalized_events(catalog: DataFrame) -> DataFrame:
    """Catalog rows in the shape used for matching and summaries:
    event_id, name, description, attending_count (missing read as 0),
    city ('Unknown' when missing) and day (UTC date, default 2000-01-01)."""
    return catalog.select(
        "event_id",
        "name",
        "description",
        F.coalesce(F.col("attending_count"), F.lit(0)).cast("bigint").alias("attending_count"),
        city_or_unknown(F.col("place_city")).alias("city"),
        event_day(F.col("start_time")).alias("day"),
    )
