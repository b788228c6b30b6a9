"""Decoding stored reply pages of the event-search and attendee services.

A page is one stored HTTP reply.  Pages with a status other than 200, no
body, a body that is not JSON, or no top-level ``data`` array carry nothing
and are quarantined with a reason; the others are exploded into one row per
non-null listed item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtrail.functions.frames import add_columns_once
from tagtrail.functions.text import start_instant
from tagtrail.schemas import ATTENDEE, REPLY_PAGE, SEARCH_EVENT


#: Spark's parser is lenient in these points by default.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(element: str) -> Column:
    """The body as the first of two elements, of type ``element``.

    A parser stops at the end of the first value.  With a null behind it in an
    array, the body is one JSON value exactly when two elements come out.
    """
    return F.from_json(F.concat(F.lit("["), "body", F.lit(",null]")), f"array<{element}>", _STRICT)


def _with_page(replies: DataFrame) -> DataFrame:
    """Add _page, the parsed body; null when that is not one JSON object."""
    parsed = add_columns_once(replies, _found=_parsed(REPLY_PAGE.simpleString()))
    return parsed.withColumn("_page", F.when(F.size("_found") == 2, F.get("_found", F.lit(0))))


def _listed(replies: DataFrame, item: StructType, *columns: str) -> DataFrame:
    """One row per element of ``data`` on a readable page: pos and item.

    Elements are parsed one by one, so one that is no object costs only itself.
    """
    good = _with_page(replies.where(F.col("http_status") == 200))
    listed = good.select(*columns, F.posexplode("_page.data").alias("pos", "_raw"))
    return add_columns_once(listed, item=F.from_json("_raw", item))


def decode_search_replies(search_replies: DataFrame) -> DataFrame:
    """One row per non-null event with an id on a readable search page."""
    return (
        _listed(search_replies, SEARCH_EVENT, "page_id", "request_id", "request_key", "fetched_at")
        .withColumnRenamed("item", "e")
        .where(F.col("e").isNotNull() & F.col("e.id").isNotNull())
        .select(
            "page_id",
            F.col("pos").cast("int").alias("pos"),
            "request_id",
            "request_key",
            "fetched_at",
            F.col("e.id").alias("event_id"),
            F.col("e.name").alias("name"),
            F.col("e.description").alias("description"),
            F.col("e.attending_count").alias("attending_count"),
            F.col("e.place.location.city").alias("place_city"),
            F.col("e.start_time").alias("start_raw"),
            start_instant(F.col("e.start_time")).alias("start_time"),
        )
    )


def decode_attendee_replies(attendee_replies: DataFrame) -> DataFrame:
    """One row per non-null person with an id on a readable attendee page."""
    return (
        _listed(attendee_replies, ATTENDEE, "page_id", "request_id", "event_id", "fetched_at")
        .withColumnRenamed("item", "p")
        .where(F.col("p").isNotNull() & F.col("p.id").isNotNull())
        .select(
            "page_id",
            F.col("pos").cast("int").alias("pos"),
            "request_id",
            "event_id",
            "fetched_at",
            F.col("p.id").alias("user_id"),
            F.col("p.name").alias("user_name"),
        )
    )


def classify_pages(replies: DataFrame, source: str, key_col: str) -> DataFrame:
    """Every page with its verdict.

    Columns: source, page_id, request_id, request_key, page_no, fetched_at,
    http_status, has_next (the page names a next page) and reason, null for
    a readable page, else the first of 'status', 'no_body', 'bad_json',
    'no_data' that applies.
    """
    # Only pages without data are parsed again, to see whether they are JSON at all.
    is_json = F.coalesce(F.size(_parsed("string")) == 2, F.lit(False))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("status"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("_page.data").isNull(), F.when(is_json, F.lit("no_data")).otherwise(F.lit("bad_json")))
    )
    return (
        _with_page(replies)
        .select(
            F.lit(source).alias("source"),
            "page_id",
            "request_id",
            F.col(key_col).alias("request_key"),
            "page_no",
            "fetched_at",
            "http_status",
            F.col("_page.paging.next").isNotNull().alias("has_next"),
            reason.alias("reason"),
        )
    )


def classify_search_pages(search_replies: DataFrame) -> DataFrame:
    """Every search page with its verdict (see classify_pages)."""
    return classify_pages(search_replies, "search", "request_key")


def classify_attendee_pages(attendee_replies: DataFrame) -> DataFrame:
    """Every attendee page with its verdict; request_key is the event_id."""
    return classify_pages(attendee_replies, "attendee", "event_id")


def bad_reply_pages(search_replies: DataFrame, attendee_replies: DataFrame) -> DataFrame:
    """Pages of both services that carry no usable data, with the reason."""
    cols = ["source", "page_id", "request_id", "request_key", "http_status", "reason"]
    return (
        classify_search_pages(search_replies)
        .unionByName(classify_attendee_pages(attendee_replies))
        .where(F.col("reason").isNotNull())
        .select(*cols)
    )


def request_status(pages: DataFrame) -> DataFrame:
    """Per (source, request_id) of classified pages: whether the page chain is
    complete, with page counts.

    A request is complete when its readable pages cover every page number
    from 0 to the largest readable one, m, and no readable page m names a
    next page.  Columns: source, request_id, request_key, pages, good_pages,
    max_page_no, requested_at (earliest fetch) and complete.
    """
    per_page = pages.groupBy("source", "request_id", "page_no").agg(
        F.first("request_key", ignorenulls=True).alias("request_key"),
        F.max(F.col("reason").isNull()).alias("good"),
        F.max(F.col("reason").isNull() & F.col("has_next")).alias("good_next"),
        F.min("fetched_at").alias("fetched_at"),
    )
    good_no = F.when(F.col("good"), F.col("page_no"))
    per_request = per_page.groupBy("source", "request_id").agg(
        F.min("request_key").alias("request_key"),
        F.count(F.lit(1)).alias("pages"),
        F.count(good_no).alias("good_pages"),
        F.max("page_no").alias("max_page_no"),
        F.min(good_no).alias("_min_good"),
        F.max(good_no).alias("_max_good"),
        F.max_by("good_next", good_no).alias("_next_at_max"),
        F.min("fetched_at").alias("requested_at"),
    )
    complete = (
        (F.col("good_pages") > 0)
        & (F.col("_min_good") == 0)
        & (F.col("good_pages") == F.col("_max_good") + 1)
        & ~F.col("_next_at_max")
    )
    return per_request.withColumn("complete", F.coalesce(complete, F.lit(False))).drop(
        "_min_good", "_max_good", "_next_at_max"
    )


def reply_page_gaps(search_replies: DataFrame, attendee_replies: DataFrame) -> DataFrame:
    """Requests whose page chain is incomplete and should be fetched again."""
    pages = classify_search_pages(search_replies).unionByName(
        classify_attendee_pages(attendee_replies))
    return (
        request_status(pages)
        .where(~F.col("complete"))
        .select("source", "request_id", "request_key", "pages", "good_pages", "max_page_no")
    )
