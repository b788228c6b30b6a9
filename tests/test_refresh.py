"""The analysis kept current over several arrivals equals one over all inputs."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tagtrail.operators import summary
from tagtrail.operators.catalog import EVENT_FIELDS
from tagtrail.plans import queries, streams
from tagtrail.plans.duckdb_sql import EVENT_HISTORY_SQL
from tagtrail.streaming.common import new_job_folder
from tagtrail.streaming.top_people import TopPeople
from tests.compare import diff, duckdb_rows, spark_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_event_history_equals_its_statement(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    rows = streams.event_history(spark, data_dir)
    got, want = spark_rows(rows), duckdb_rows(data_dir, EVENT_HISTORY_SQL)
    assert Counter(got) == Counter(want), diff(got, want)
    last = rows.where("valid_to IS NULL").select("event_id", *EVENT_FIELDS)
    catalog = queries.event_catalog(spark, data_dir).select("event_id", *EVENT_FIELDS)
    assert Counter(spark_rows(last)) == Counter(spark_rows(catalog))


def test_top_people_follow_all_changes(spark):
    rng, counts, refills = random.Random(4), {}, []
    def frame(people):
        return spark.createDataFrame([(u, n, counts[u, n]) for u, n in people], "user_id string, user_name string, count long")
    def everybody():
        refills.append(1)
        return frame(counts).where("count > 0")
    path = f"{new_job_folder(spark, 'test-top')}/top"
    names = [(f"u{i}", rng.choice([None, "", "n"])) for i in range(60)]
    for step in range(14):
        changed = names if step == 0 else rng.sample(names, 8)
        for person in changed:  # falling counts empty the list in the end; small numbers make ties
            counts[person] = rng.randint(0, 9) if step < 7 else max(0, counts[person] - 5)
        got = spark_rows(TopPeople(spark, path, 5, held=12).update(frame(changed), everybody).orderBy("rank"))
        order = sorted((p for p in counts if counts[p]), key=lambda p: (-counts[p], p[0], p[1] is None, p[1] or ""))
        assert got == [(i + 1, *p, counts[p]) for i, p in enumerate(order[:5])]
    assert 1 <= len(refills) < 8


def test_renewed_summary_counts_only_changed_groups(spark):
    # Made-up events: "b" gets another description, "c" is new, the group of "a" stays as it is.
    columns = "tag string, event_id string, city string, day string, attending_count long"
    old = spark.createDataFrame([("t", "a", "X", "1", 1), ("t", "b", "Y", "1", 2)], columns)
    new = old.unionByName(spark.createDataFrame([("t", "c", "Z", "1", 3)], columns))
    told = "event_id string, description string"
    texts = spark.createDataFrame([("a", "red"), ("b", "green")], told)
    later = spark.createDataFrame([("a", "red"), ("b", "blue"), ("c", "grey")], told)
    groups = summary.group_digests(new, later)
    same = groups.join(summary.group_digests(old, texts), [*summary.GROUP, "digest"], "left_semi").select(*summary.GROUP)
    assert [r.city for r in same.collect()] == ["X"]
    before = summary.event_summary(old, summary.event_word_counts(texts)).withColumn("total_attending", F.lit(99).cast("long"))
    got = {r.city: (r.total_attending, [w.word for w in r.top_words])
           for r in summary.renewed_summary(before, same, new, later).collect()}
    assert got == {"X": (99, ["red"]), "Y": (2, ["blue"]), "Z": (3, ["grey"])}
