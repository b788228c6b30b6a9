"""Estimates stay within their stated error of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagtrail.plans import queries as q
from tagtrail.plans.duckdb_sql import (
    APPROX_DISTINCT_ATTENDEES_BY_TAG_SQL,
    APPROX_DISTINCT_TAGS_BY_CITY_DAY_SQL,
    AUDIENCE_REACH_SQL,
)
from tagtrail.operators.reach import daily_reach, merge_reach, reach_within, rolling_reach
from tagtrail.operators.sketches import merge_sketches, sketch_items, sketched_counts
from tests.compare import duckdb_rows


def within(est: dict, exact: dict, share: float):
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= share * v, (k, est[k], v)


def test_distinct_tags_estimate(spark, odd_dir):
    est = {(r.city, r.day): r.tags_estimate for r in q.approx_distinct_tags_by_city_day(spark, odd_dir).collect()}
    exact = {(c, d): n for c, d, n in duckdb_rows(odd_dir, APPROX_DISTINCT_TAGS_BY_CITY_DAY_SQL)}
    within(est, exact, 0.05)


def test_distinct_attendees_estimate(spark, odd_dir):
    est = {r.tag: r.people_estimate for r in q.approx_distinct_attendees_by_tag(spark, odd_dir).collect()}
    exact = {t: n for t, n in duckdb_rows(odd_dir, APPROX_DISTINCT_ATTENDEES_BY_TAG_SQL)}
    within(est, exact, 0.05)


def test_top_word_and_attendee_estimates_meet_bounds(spark, small_dir):
    exact_words = {(r.tag, r.city, r.day, r.word): r["count"] for r in q.word_counts(spark, small_dir).collect()}
    for r in q.approx_top_words(spark, small_dir).collect():
        assert r.count_estimate >= exact_words[(r.tag, r.city, r.day, r.word)]
    exact = {(r.user_id, r.user_name): r["count"] for r in q.attendee_counts(spark, small_dir).collect()}
    top = q.approx_frequent_attendees(spark, small_dir).collect()
    assert len(top) == min(20, len(exact))
    c20 = sorted(exact.values(), reverse=True)[len(top) - 1]
    for r in top:
        assert exact[(r.user_id, r.user_name)] <= r.count_estimate and r.count_estimate >= c20


def test_stored_sketches_of_batches_merge_within_their_error(spark, tmp_path):
    tracked, exact = 100, {}
    for batch in range(2):  # made-up items: 2,000 rare ones in each batch and 10 frequent ones
        items = [f"rare{batch}-{i}" for i in range(2000)] + [f"top{i}" for i in range(10) for _ in range(500 + 100 * i)]
        for item in items:
            exact[item] = exact.get(item, 0) + 1
        rows = spark.createDataFrame([(item, "all") for item in items] + [(None, "all")], "item string, place string")
        sketch_items(rows, F.col("item"), ["place"], tracked).write.parquet(f"{tmp_path}/day={batch}")
    merged = merge_sketches(spark.read.parquet(str(tmp_path)), ["place"])
    got = {r.item: r.count_estimate for r in sketched_counts(merged, ["place"], tracked).collect()}
    slack = 3.5 / tracked * sum(exact.values())
    assert len(got) <= tracked and all(exact[i] <= n <= exact[i] + slack for i, n in got.items())
    assert {i for i, n in exact.items() if n > slack} <= got.keys()


def test_weekly_reach_estimate(spark, small_dir):
    est = {(r.tag, r.day): r.reach_estimate for r in q.audience_reach(spark, small_dir).collect()}
    exact = {(t, d): n for t, d, n in duckdb_rows(small_dir, AUDIENCE_REACH_SQL)}
    assert est
    within(est, exact, 0.05)


def test_reach_of_stored_days(spark):
    # Made-up events on three days, of which each shares half its people with the next.
    days = {"a": "2024-02-28", "b": "2024-03-01", "c": "2024-03-06", "d": "2000-01-01"}
    matched = spark.createDataFrame([("t", e, d) for e, d in days.items()], "tag string, event_id string, day string")
    attended = spark.createDataFrame(
        [(e, str(i), None if i % 2 else "n") for k, e in enumerate("abcd") for i in range(k * 10_000, k * 10_000 + 20_000)]
        + [("a", "0", "")], "event_id string, user_id string, user_name string")
    stored = daily_reach(matched, attended)
    twice = merge_reach(stored.unionByName(stored))
    assert twice.agg(F.max(F.length("people"))).first()[0] < 10_000
    got = {r.day: r.reach_estimate for r in rolling_reach(twice).collect()}
    within(got, {"2024-02-28": 20_001, "2024-03-01": 30_001, "2024-03-06": 30_000}, 0.05)
    assert got == {r.day: r.reach_estimate for r in rolling_reach(stored).collect()}
    within({r.tag: r.reach_estimate for r in reach_within(stored, "2024-02-01", "2024-03-31").collect()}, {"t": 40_001}, 0.05)
