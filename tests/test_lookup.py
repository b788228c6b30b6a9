"""The paged lookup against services made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from tagtrail.sources.lookup import new_lookups, paged_lookup, replay_calls
from tagtrail.sources.replies import decode_search_replies, reply_page_gaps


def pages_of(n_items: int, size: int, key: str, cursor):
    start = int(cursor or 0)
    items = [{"id": f"{key}-{i}", "name": f"{key} {i}"} for i in range(start, min(start + size, n_items))]
    nxt = str(start + size) if start + size < n_items else None
    body = {"data": items}
    if nxt:
        body["paging"] = {"next": "more"}
    return 200, json.dumps(body), nxt


def made_up_service(key, cursor, page_size):
    """Invented service: 'many' has 7 items, 'none' has none, 'flaky' fails
    once per page before answering, 'loop' keeps returning the same cursor."""
    if key == "none":
        return 200, json.dumps({"data": []}), None
    if key == "loop":
        return 200, json.dumps({"data": [{"id": "l", "name": "l"}], "paging": {"next": "x"}}), "again"
    if key == "flaky":
        import random
        if random.random() < 0.5:
            raise ConnectionError("made-up outage")
        return pages_of(4, page_size, key, cursor)
    return pages_of(7, page_size, key, cursor)


def test_every_page_of_every_key(spark):
    keys = spark.createDataFrame([(k,) for k in ["many", "none", "many", "loop", "flaky", None]], "key string")
    pages = paged_lookup(keys, made_up_service, page_size=3, retries=20).cache()
    good = pages.where("http_status = 200")
    per_key = {r.request_key: r["count"] for r in good.groupBy("request_key").count().collect()}
    assert per_key["many"] == 3 and per_key["none"] == 1 and per_key["loop"] == 2 and per_key["flaky"] == 2
    events = decode_search_replies(pages)
    assert events.where("request_key = 'many'").count() == 7
    assert events.where("request_key = 'flaky'").count() == 4
    gaps = {r.request_key for r in reply_page_gaps(pages, spark.createDataFrame(
        [], "page_id string, request_id string, event_id string, page_no int, fetched_at timestamp, "
            "http_status int, body string")).collect()}
    assert gaps == {"loop"}


def test_replayed_lookups_are_spread_over_tasks(spark):
    # Made-up replies: two pages for each of 200 keys.
    replies = spark.range(400).selectExpr(
        "concat('r', id) AS reply_id", "'search' AS kind", "concat('k', id div 2) AS lookup_key",
        "if(id % 2 = 0, NULL, 'next') AS cursor", "1 AS attempt", "200 AS http_status", "if(id % 2 = 0, 'next', NULL) AS next_cursor")
    calls = replay_calls(new_lookups(replies), replies).withColumn("task", F.spark_partition_id()).collect()
    assert len(calls) == 400 and all(c.complete and c.reply_id for c in calls)
    assert len({c.task for c in calls}) == spark.sparkContext.defaultParallelism
