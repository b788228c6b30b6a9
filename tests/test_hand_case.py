"""The three reports and their parts on the hand-worked input set."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagtrail.plans import queries as q
from tagtrail.plans import streams
from tagtrail.plans.inputs import AudienceData
from tagtrail.schemas import SEARCH_REPLIES
from tagtrail.sources.replies import bad_reply_pages, decode_attendee_replies, decode_search_replies
from tagtrail.streaming import events as ev
from tagtrail.streaming.common import await_all, new_job_folder, write_batch
from tests.hand_case import page, write_hand_case


@pytest.fixture(scope="module")
def hand(spark):
    return write_hand_case(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dictionaries(spark, hand):
    assert rows(q.keyword_dictionary(spark, hand), "tags_id", "tags") == [
        (1, ["jazz", "food"]), (2, ["food", "art"]), (3, ["chess"]), (4, ["unused"]), (5, [])]
    assert rows(q.city_dictionary(spark, hand), "city_id", "city") == [(10, "Boston"), (20, "New")]
    assert rows(q.dictionary_rejects(spark, hand), "dictionary", "line_no", "reason") == [
        ("city", 4, "bad_id")]
    assert rows(q.dictionary_conflicts(spark, hand), "dictionary", "id", "lines", "distinct_values",
                "kept_line_no") == [("keyword", 3, 2, 2, 6)]


def test_log_parse_and_rejects(spark, hand):
    parsed = q.parsed_logs(spark, hand)
    assert parsed.count() == 7
    assert rows(q.log_rejects(spark, hand), "line_no", "reason") == [(2, "too_few_tokens")]
    b3 = parsed.where("log_file = 'c1/bid.20161004.log' and line_no = 1").first()
    assert (b3.day, b3.city_id, b3.tags_id) == ("20161004", 20, 3)


def test_city_day_tags(spark, hand):
    got = sorted(((r.city, r.day, r.tags) for r in q.city_day_tags(spark, hand).collect()),
                 key=lambda r: (r[0] or "", r[1]))
    assert got == sorted([
        ("Boston", "20161003", ["art", "food", "jazz"]),
        ("New", "20161004", ["chess"]),
        (None, "20161004", ["food", "jazz"]),
        ("Boston", "20161005", []),
        ("Boston", "20161006", []),
    ], key=lambda r: (r[0] or "", r[1]))


def test_unique_tags(spark, hand):
    assert rows(q.unique_tags(spark, hand), "tag") == [("art",), ("chess",), ("food",), ("jazz",)]


def test_catalog_latest_version(spark, hand):
    cat = {r.event_id: r for r in q.event_catalog(spark, hand).collect()}
    assert set(cat) == {"e1", "e2", "e3", "e4"}
    assert cat["e2"].description is None and cat["e2"].place_city == "Boston"
    assert cat["e2"].requests == 3


def test_event_summary(spark, hand):
    got = {(r.tag, r.city, r.day): (r.total_attending, [(w.word, w["count"]) for w in r.top_words])
           for r in q.event_summary(spark, hand).collect()}
    assert got == {
        ("chess", "Unknown", "2000-01-01"): (7, [("chess", 1)]),
        ("food", "Boston", "2016-10-05"): (5, []),
        ("jazz", "Boston", "2016-10-05"): (15, [("jazz", 2), ("3rd", 1), ("caf", 1), ("the", 1)]),
    }


def test_event_summary_report_line(spark, hand):
    lines = [r.value for r in q.event_summary_report(spark, hand).orderBy("line_no").collect()]
    assert lines[2] == ("TAG : jazz,      CITY : Boston,      DATE : 2016-10-05,      ATTENDS : 15,"
                        "        TOKEN_MAP : jazz:2 3rd:1 caf:1 the:1 ")
    assert lines[1].endswith("TOKEN_MAP : ")


def test_city_tags_report(spark, hand):
    lines = [r.value for r in q.city_tags_report(spark, hand).orderBy("line_no").collect()]
    assert lines[:3] == ["####_null_20161004", "Tag : food", "Tag : jazz"]
    assert "####_Boston_20161005" in lines
    assert [r.line_no for r in q.city_tags_report(spark, hand).orderBy("line_no").collect()] == \
        list(range(1, len(lines) + 1))


def test_unique_tags_report(spark, hand):
    lines = [r.value for r in q.unique_tags_report(spark, hand).orderBy("line_no").collect()]
    assert lines == ["Unique tags: ", "art", "chess", "food", "jazz"]


def test_frequent_attendees(spark, hand):
    got = rows(q.frequent_attendees(spark, hand), "rank", "user_id", "user_name", "count")
    assert got == [(1, "u1", "Ann", 3), (2, "u2", "Bob", 2), (3, "u3", "Ann", 2)]
    got = rows(q.frequent_attendees_distinct_events(spark, hand), "rank", "user_id", "count")
    assert got == [(1, "u1", 2), (2, "u2", 2), (3, "u3", 1)]
    report = q.attendee_report(spark, hand)
    assert report.columns == ["count", "id", "name"]


def test_search_audit_and_pending(spark, hand):
    audit = rows(q.search_match_audit(spark, hand), "tag", "event_id", "by_service", "by_rule")
    assert ("art", "e4", True, False) in audit
    assert ("jazz", "e2", True, True) in audit
    pending = rows(q.pending_lookups(spark, hand), "kind", "lookup_key")
    assert ("search", "jazz") not in pending


def test_bad_pages_and_gaps(spark, hand):
    bad = rows(q.bad_reply_pages(spark, hand), "page_id", "reason")
    assert bad == [("a05", "status"), ("p03", "status"), ("p07", "bad_json")]
    gaps = rows(q.reply_page_gaps(spark, hand), "request_id")
    assert ("r5",) in gaps and ("q5",) in gaps and ("r1",) not in gaps


def test_log_quality(spark, hand):
    got = {r.log_file: r for r in q.log_quality_by_file(spark, hand).collect()}
    f6 = got["c1/bid.20161006.log"]
    assert (f6.lines, f6.accepted, f6.rejected, f6.unknown_tags, f6.repeated) == (3, 2, 1, 1, 1)
    assert got["c1/bid.20161004.log"].unknown_city == 1


def test_stream_reads_tables_stored_as_folders(spark, hand):
    got = rows(streams.stream_unique_tags(spark, hand), "tag")
    assert got and got == rows(q.unique_tags(spark, hand), "tag")


def test_odd_reply_bodies(spark):
    # Bodies made up for this test.
    bodies = {"p1": '{"data": [1, {"id": "2"}, null]}', "p2": '{"data": [{"id": "3"}]} xyz', "p3": '{"data": 4}',
              "p4": "{'data': []}", "p5": '{"data": [{"id": NaN}]}', "p6": '[{"data": [{"id": "4"}]}]', "p7": "null",
              "p8": "", "p9": '{"data": []},{"data": []}', "q1": '{"data": []}],[null', "q2": '{"data": []}\n'}
    pages = spark.createDataFrame([page(k, "r", "jazz", 0, 200, v) for k, v in bodies.items()], SEARCH_REPLIES)
    people = pages.withColumnRenamed("request_key", "event_id")
    assert rows(decode_search_replies(pages), "page_id", "event_id") == [("p1", "2")]
    assert rows(decode_attendee_replies(people), "page_id", "user_id") == [("p1", "2")]
    reasons = rows(bad_reply_pages(pages, people).where("source = 'search'"), "page_id", "reason")
    assert reasons == [("p2", "bad_json"), ("p3", "no_data"), ("p4", "bad_json"), ("p5", "bad_json"), ("p6", "no_data"),
                       ("p7", "no_data"), ("p8", "bad_json"), ("p9", "bad_json"), ("q1", "bad_json")]


def test_repeated_batches_change_no_streamed_report(spark, hand):
    d = AudienceData(spark, hand)
    lines, search, people = (streams._lines(spark, hand), streams._search_pages(spark, hand),
                             streams._attendee_pages(spark, hand))
    folder = new_job_folder(spark, "repeat")
    queries, ranking = ev.frequent_attendees_job(spark, lines, d.tag_dict, search, people, folder)
    await_all(queries)
    want = rows(ranking.current(), "rank", "user_id", "count")
    assert want == rows(q.frequent_attendees(spark, hand), "rank", "user_id", "count")
    for source in ("attendance", "tags", "catalog"):
        stored = spark.read.parquet(f"{folder}/{source}/batch_id=0")
        ranking(source, stored, 0, lambda: None)
        assert rows(ranking.current(), "rank", "user_id", "count") == want

    # A city's events move, and the job stops right after storing them.
    folder = new_job_folder(spark, "stopped")
    queries, report = ev.event_summary_job(spark, lines, d.tag_dict, search, folder)
    await_all(queries)
    city = F.lit(report.current().where("city <> 'Unknown'").first().city)
    moved = (ev.streamed_catalog(spark, folder).where(F.col("place_city") == city)
             .withColumn("place_city", F.lit("Elsewhere")))
    moved = spark.createDataFrame(moved.collect(), moved.schema)
    write_batch(moved, f"{folder}/catalog", 9)
    report("catalog", moved, 9, lambda: None)
    assert not report.current().where(F.col("city") == city).collect()
    assert report.current().where("city = 'Elsewhere'").collect()
