"""Streams read in several batches, out of order and across a restart end
with the same tables as the batch queries."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagtrail.operators import city_day
from tagtrail.operators.matching import match_pairs
from tagtrail.plans import queries as q
from tagtrail.plans import streams
from tagtrail.plans.duckdb_sql import EVENT_WORD_INDEX_SQL
from tagtrail.plans.incremental import merge_log_batch, stored_city_day_tags
from tagtrail.plans.inputs import AudienceData
from tagtrail.schemas import BID_LOG, SEARCH_REPLIES
from tagtrail.sources.tables import read_table
from tagtrail.streaming import events as ev
from tagtrail.streaming import logs as lg
from tagtrail.streaming.common import (
    OPEN_BATCHES,
    await_all,
    current_rows,
    new_job_folder,
    next_batch_id,
    read_batches,
    read_stream,
    write_batch,
)
from tagtrail.streaming.word_index import event_entries
from tests.compare import diff, duckdb_rows, spark_rows
from tests.hand_case import write_hand_case


@pytest.fixture(scope="module")
def hand(spark):
    return write_hand_case(spark)


def split_by(spark, df, col, folder):
    """Write each value of ``col`` as its own Parquet file, newest first."""
    os.makedirs(folder, exist_ok=True)
    values = sorted((r[0] for r in df.select(col).distinct().collect()), reverse=True)
    paths = []
    for i, v in enumerate(values):
        out = os.path.join(folder, f"out-{i:03d}")
        df.where(F.col(col) == v).coalesce(1).write.parquet(out)
        (part,) = [f for f in os.listdir(out) if f.endswith(".parquet")]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        os.rename(os.path.join(out, part), path)
        paths.append(path)
    return paths


def staged_files(spark, df, col):
    """Files of ``df`` split by ``col`` in a staging folder, and an empty
    folder the stream reads from."""
    staging = tempfile.mkdtemp(prefix="tagtrail-stage-")
    paths = split_by(spark, df, col, staging)
    return paths, tempfile.mkdtemp(prefix="tagtrail-arrive-")


def arrive(paths, folder):
    for p in paths:
        os.rename(p, os.path.join(folder, os.path.basename(p)))


def test_city_day_tags_stream_with_restart(spark, hand):
    d = AudienceData(spark, hand)
    paths, incoming = staged_files(spark, d.bid_log, "log_file")
    folder = new_job_folder(spark, "test-city-day")
    arrive(paths[:2], incoming)
    await_all(lg.city_day_tags_stream(read_stream(spark, incoming, BID_LOG, max_files_per_trigger=1),
                                      d.tag_dict, d.city_dict, folder))
    arrive(paths[2:], incoming)
    await_all(lg.city_day_tags_stream(read_stream(spark, incoming, BID_LOG, max_files_per_trigger=1),
                                      d.tag_dict, d.city_dict, folder))
    got = spark_rows(lg.streamed_city_day_tags(spark, folder))
    assert Counter(got) == Counter(spark_rows(q.city_day_tags(spark, hand)))
    rejects = spark.read.parquet(f"{folder}/rejects")
    assert rejects.count() == 1


def test_log_ingest_exactly_once_across_restart(spark, hand):
    d = AudienceData(spark, hand)
    paths, incoming = staged_files(spark, d.bid_log, "log_file")
    folder = new_job_folder(spark, "test-ingest")
    for chunk in (paths[:1], paths[1:3], paths[3:], []):
        arrive(chunk, incoming)
        await_all([lg.ingest_logs(read_stream(spark, incoming, BID_LOG), d.tag_dict, d.city_dict, folder)])
    got = spark_rows(lg.ingested_logs(spark, folder))
    assert Counter(got) == Counter(spark_rows(q.enriched_logs(spark, hand)))


def test_unique_tags_stream(spark, small_dir):
    d = AudienceData(spark, small_dir)
    paths, incoming = staged_files(spark, d.bid_log, "log_file")
    arrive(paths, incoming)
    folder = new_job_folder(spark, "test-tags")
    await_all([lg.unique_tags_stream(read_stream(spark, incoming, BID_LOG, max_files_per_trigger=3),
                                     d.tag_dict, folder)])
    got = spark_rows(lg.streamed_tags(spark, folder))
    assert Counter(got) == Counter(spark_rows(d.tags))


def test_catalog_stream_keeps_latest_version_whatever_the_order(spark, hand):
    pages = read_table(spark, hand, "search_replies")
    paths, incoming = staged_files(spark, pages, "page_id")
    arrive(paths, incoming)
    folder = new_job_folder(spark, "test-catalog")
    await_all(ev.event_catalog_stream(read_stream(spark, incoming, SEARCH_REPLIES, max_files_per_trigger=2), folder))
    got = spark_rows(ev.streamed_catalog(spark, folder))
    assert Counter(got) == Counter(spark_rows(q.event_catalog(spark, hand)))
    assert spark.read.parquet(f"{folder}/bad_search_pages").count() == 2


def test_incremental_merge_is_idempotent(spark, small_dir):
    d = AudienceData(spark, small_dir)
    folder = new_job_folder(spark, "test-incremental")
    names = sorted((r[0] for r in d.bid_log.select("log_file").distinct().collect()), reverse=True)
    for i in range(0, len(names), 4):
        batch = d.bid_log.where(F.col("log_file").isin(names[i:i + 4]))
        assert merge_log_batch(spark, batch, d.tag_dict, d.city_dict, folder) > 0
    again = d.bid_log.where(F.col("log_file").isin(names[:4]))
    assert merge_log_batch(spark, again, d.tag_dict, d.city_dict, folder) == 0
    got = spark_rows(stored_city_day_tags(spark, folder))
    assert Counter(got) == Counter(spark_rows(city_day.city_day_tags(d.keys)))


def test_merges_do_not_grow_with_the_number_of_log_files(spark, tmp_path, monkeypatch):
    # Log lines and dictionaries made up for the test.
    lines = [(f"{i}.log", 1, "too short") for i in range(40)]
    spark.createDataFrame(lines, BID_LOG).write.parquet(f"{tmp_path}/bid_log.parquet")
    for name in ("keyword_file", "city_file"):
        spark.createDataFrame([(1, "header")], "line_no long, value string").write.parquet(f"{tmp_path}/{name}.parquet")
    merged = []
    monkeypatch.setattr(streams, "merge_log_batch", lambda spark, batch, *_: merged.append([r.log_file for r in batch.collect()]))
    assert streams.incremental_city_day_tags(spark, str(tmp_path)).count() == 0
    assert sorted(sum(merged, [])) == sorted(name for name, *_ in lines) and 1 < len(merged) <= 6


def test_merging_writes_only_groups_that_gain_a_tag(spark):
    sets = "city string, day string, tags array<string>"
    stored = spark.createDataFrame([("a", "1", ["x", "y"]), (None, "1", ["x"]), ("b", "1", [])], sets)
    batch = spark.createDataFrame([("a", "1", ["y"]), (None, "1", ["z"]), ("b", "1", []), ("c", "2", [])], sets)
    assert {(r.city, r.day, *r.tags) for r in city_day.merge_city_day_tags(stored, batch).collect()} == {
        (None, "1", "x", "z"), ("c", "2")}


def test_event_summary_stream_moves_events_between_groups(spark, hand):
    d = AudienceData(spark, hand)
    line_paths, lines_in = staged_files(spark, d.bid_log, "log_file")
    pages = read_table(spark, hand, "search_replies")
    # page p08 (the newest version of e2) arrives before p04 (an older one
    # in another city and day) and before the tags that match e2
    page_paths, pages_in = staged_files(spark, pages, "page_id")
    folder = new_job_folder(spark, "test-summary")
    arrive(page_paths[:3], pages_in)
    arrive(line_paths[:1], lines_in)
    for rest in (True, False):
        queries, report = ev.event_summary_job(
            spark, read_stream(spark, lines_in, BID_LOG, max_files_per_trigger=1), d.tag_dict,
            read_stream(spark, pages_in, SEARCH_REPLIES, max_files_per_trigger=2), folder)
        await_all(queries)
        if rest:
            arrive(page_paths[3:], pages_in)
            arrive(line_paths[1:], lines_in)
    got = spark_rows(report.current())
    assert Counter(got) == Counter(spark_rows(q.event_summary(spark, hand)))


def test_catalog_upsert_twice_changes_nothing(spark, hand):
    from tagtrail.plans.incremental import merge_search_pages, stored_catalog
    pages = read_table(spark, hand, "search_replies")
    folder = new_job_folder(spark, "test-upsert")
    newest_first = pages.where(F.col("page_id") >= "p05")
    merge_search_pages(spark, newest_first, folder)
    merge_search_pages(spark, pages, folder)
    first = spark_rows(stored_catalog(spark, folder))
    merge_search_pages(spark, pages, folder)
    assert Counter(spark_rows(stored_catalog(spark, folder))) == Counter(first)
    assert Counter(first) == Counter(spark_rows(q.event_catalog(spark, hand)))


def test_ranking_stream_follows_tags_versions_and_attendees(spark, hand):
    from tagtrail.schemas import ATTENDEE_REPLIES
    d = AudienceData(spark, hand)
    line_paths, lines_in = staged_files(spark, d.bid_log, "log_file")
    page_paths, pages_in = staged_files(spark, read_table(spark, hand, "search_replies"), "page_id")
    att_paths, att_in = staged_files(spark, read_table(spark, hand, "attendee_replies"), "page_id")
    folder = new_job_folder(spark, "test-ranking")
    arrive(att_paths[:2], att_in)
    arrive(page_paths[:4], pages_in)
    for rest in (True, False):
        queries, report = ev.frequent_attendees_job(
            spark, read_stream(spark, lines_in, BID_LOG, max_files_per_trigger=1), d.tag_dict,
            read_stream(spark, pages_in, SEARCH_REPLIES, max_files_per_trigger=3),
            read_stream(spark, att_in, ATTENDEE_REPLIES, max_files_per_trigger=1), folder)
        await_all(queries)
        if rest:
            arrive(line_paths, lines_in)
            arrive(page_paths[4:], pages_in)
            arrive(att_paths[2:], att_in)
    got = spark_rows(report.current())
    assert Counter(got) == Counter(spark_rows(q.frequent_attendees(spark, hand)))


def test_tables_stay_few_folders_over_many_batches(spark):
    root = f"{new_job_folder(spark, 'test-folding')}/table"
    schema = "k long, v long, deleted boolean"
    for b in range(1, 31):
        changes = [(b % 7, b, False), (100 + b, b, False), (99 + b, b, True)]
        for _ in range(2):  # a batch repeated after a stop counts once
            write_batch(spark.createDataFrame(changes, schema), root, b, ["k"], "deleted")
        assert next_batch_id(spark, root) == b + 1
        folders = [e.name for r in (root, f"{root}-folded") if os.path.exists(r.removeprefix("file:"))
                   for e in os.scandir(r.removeprefix("file:")) if e.is_dir()]
        assert len(folders) <= 2 * (OPEN_BATCHES + 2)
    stored = read_batches(spark, root, spark.createDataFrame([], schema).schema)
    assert len(stored.inputFiles()) <= 3 * 4 * (OPEN_BATCHES + 2)
    want = {k: max(b for b in range(1, 31) if b % 7 == k) for k in range(7)} | {130: 30}
    assert {r.k: r.v for r in current_rows(stored, ["k"], "deleted").collect()} == want


def test_streams_keep_their_state_in_rocksdb(spark, hand):
    d = AudienceData(spark, hand)
    folder = new_job_folder(spark, "test-state")
    await_all(lg.city_day_tags_stream(streams._lines(spark, hand), d.tag_dict, d.city_dict, folder))
    saved = [f for _, _, names in os.walk(f"{folder}/checkpoint/state".removeprefix("file:")) for f in names]
    assert any(f.endswith((".zip", ".changelog")) for f in saved)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_word_index_equals_its_statement(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    got = spark_rows(streams.event_word_index(spark, data_dir))
    want = duckdb_rows(data_dir, EVENT_WORD_INDEX_SQL)
    assert Counter(got) == Counter(want), diff(got, want)


def test_word_index_follows_versions_and_answers_tags(spark, hand):
    pages = read_table(spark, hand, "search_replies")
    paths, incoming = staged_files(spark, pages, "page_id")  # the newest versions arrive first
    folder = new_job_folder(spark, "test-words")
    for chunk in (paths[:3], paths[3:], []):
        arrive(chunk, incoming)
        queries, index = ev.event_words_job(
            spark, read_stream(spark, incoming, SEARCH_REPLIES, max_files_per_trigger=1), folder)
        await_all(queries)
    d = AudienceData(spark, hand)
    assert Counter(spark_rows(index.entries())) == Counter(spark_rows(event_entries(d.events)))
    assert Counter(spark_rows(index.match(d.tags))) == Counter(spark_rows(match_pairs(d.tags, d.events)))
    # A single tag reads the stored files through a filter on its own words.
    assert "PushedFilters: [In(word, [food,truck])]" in index.entries(["food", "truck"])._jdf.queryExecution().toString()
    files = index.entries().count()
    index.update(99, d.events, d.events)
    assert spark.read.parquet(f"{folder}/words/batch_id=99").count() == 0 and index.entries().count() == files
