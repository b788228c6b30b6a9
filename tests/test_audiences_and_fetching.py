"""Event guides, similar interests, lookups against recorded replies and
compacted tables, each against a plain computation over the whole tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tagtrail.operators import audiences
from tagtrail.plans import fetching, queries
from tagtrail.plans.inputs import AudienceData
from tagtrail.sources import ledger as ledgers
from tagtrail.sources.ledger import CallLedger, live_service
from tagtrail.sources.lookup import paged_lookup
from tagtrail.sources.replies import decode_attendee_replies, decode_search_replies
from tagtrail.streaming.common import new_job_folder
from tagtrail.streaming.compaction import CompactedTable, compact_change_tables
from tests.hand_case import write_hand_case


@pytest.fixture(params=["small", "odd"])
def data_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "small" else odd_dir


def table(spark, data_dir, name):
    return spark.read.parquet(f"{data_dir}/{name}.parquet").collect()


def test_events_for_each_city(spark):
    """Boston's logs hold jazz and food on three lines (one a copy), food and art on one."""
    rows = queries.city_event_guide(spark, write_hand_case(spark)).orderBy("city", "rank").collect()
    assert [(r.city, r["rank"], r.event_id, r.tags, r.log_lines) for r in rows] == [
        ("boston", 1, "e2", ["food", "jazz"], 5), ("boston", 2, "e1", ["jazz"], 2)]


def test_city_names_keep_their_words(spark):
    data = AudienceData(spark, write_hand_case(spark))
    from tagtrail.sources.dictionaries import city_dictionary
    assert {r.city for r in city_dictionary(data.city_file, whole_names=True).collect()} == {"Boston", "New York"}


def test_similar_interests_equal_plain_sets(spark, data_dir):
    people = defaultdict(set)
    for r in queries.tag_attendance(spark, data_dir).collect():
        people[r.tag.lower()].add((r.user_id, r.user_name))
    want = []
    for tag, mine in people.items():
        near = sorted((-len(mine & p) / len(mine | p), -len(mine & p), t) for t, p in people.items() if t != tag and mine & p)
        want += [(tag, i + 1, t, -common, -share) for i, (share, common, t) in enumerate(near[:10])]
    assert Counter(map(tuple, queries.similar_interests(spark, data_dir).collect())) == Counter(want)


def test_each_pair_of_interests_is_counted_once(spark, monkeypatch):
    kept, write = [], audiences.materialize
    monkeypatch.setattr(audiences, "materialize", lambda df: kept.append(write(df)) or kept[-1])
    matched = spark.createDataFrame([(t, e) for e, tags in (("e1", "abc"), ("e2", "Bcd")) for t in tags], "tag string, event_id string")
    attended = spark.createDataFrame([("e1", "u1", "x"), ("e2", "u1", "x"), ("e2", "u2", None)], "event_id string, user_id string, user_name string")
    got = {(r.tag, r.similar_tag): (r.common, r.similarity) for r in audiences.similar_interests(matched, attended).collect()}
    assert len(got) == 12 and got["b", "a"] == got["a", "b"] == (1, 0.5) and got["c", "d"] == (2, 1.0)
    pairs = [frozenset((r.a, r.b)) for r in kept[-1].collect()]
    assert len(pairs) == len(set(pairs)) == 10


def follow_plainly(replies):
    """(reply_id, page_no, call_no, complete) by a plain walk along the cursors."""
    answers = defaultdict(list)
    for r in sorted(replies, key=lambda r: (r.attempt, r.reply_id)):
        answers[r.kind, r.lookup_key, r.cursor].append(r)
    out = []
    for kind, key in {(r.kind, r.lookup_key) for r in replies}:
        got, cursor, called, page_no, complete = [], None, [], 0, None
        while complete is None:
            called.append(cursor)
            page = None
            for r in answers[kind, key, cursor]:
                got.append((r.reply_id, page_no, len(got) + 1))
                if r.http_status == 200:
                    page = r
                    break
            if page is not None and page.next_cursor is None:
                complete = True
            elif page is None or page.next_cursor in called:
                complete = False
            else:
                cursor, page_no = page.next_cursor, page_no + 1
        out += [(*g, complete) for g in got]
    return out


def test_recorded_lookups_are_followed_to_their_end(spark, data_dir):
    replies = table(spark, data_dir, "service_replies")
    got = fetching.paged_lookup_service_replay(spark, data_dir).collect()
    assert Counter((r.reply_id, r.page_no, r.call_no, r.complete) for r in got) == Counter(follow_plainly(replies))
    bodies = {r.reply_id: (r.kind, r.lookup_key, r.http_status, r.body) for r in replies}
    assert all(bodies[r.reply_id] == (r.kind, r.lookup_key, r.http_status, r.body) for r in got)


def test_missing_replies_are_fetched_once(spark, small_dir):
    data = AudienceData(spark, small_dir)
    service = fetching.recorded_ledger(spark, small_dir).look_up
    pending = {tuple(r) for r in queries.pending_lookups(spark, small_dir).collect()}
    more, report = fetching.fetch_missing(data, service)
    rows = {(r.kind, r.lookup_key): r for r in report.collect()}
    assert {k for k in rows if k[0] == "search"} == {k for k in pending if k[0] == "search"}
    assert {k for k in pending if k[0] == "attendees"} <= rows.keys()
    received = Counter((r.kind, r.lookup_key) for r in queries_replay(spark, small_dir))
    assert {k: r.replies for k, r in rows.items()} == {k: received[k] for k in rows}
    assert any(r.pending for r in rows.values()) and not all(r.pending for r in rows.values())
    again, second = fetching.fetch_missing(more, service)
    assert {(r.kind, r.lookup_key) for r in second.collect()} == {k for k, r in rows.items() if r.pending}
    for name in ("search_replies", "attendee_replies"):
        before, after = getattr(more, name), getattr(again, name)
        assert before.count() == after.count() > getattr(data, name).count()
        assert getattr(data, name).exceptAll(after).count() == 0


def test_fetched_pages_are_there_in_a_later_session(spark, small_dir):
    folder = new_job_folder(spark, "test-ledger")
    first = {(r.kind, r.lookup_key): r for r in fetching.fetch_missing_replies(spark, small_dir, folder).collect()}

    def no_calls(lookups):
        raise AssertionError("a stored lookup was made again")
    ledger = CallLedger(spark, folder, no_calls)
    data = fetching.with_fetched(AudienceData(spark, small_dir), ledger)
    pages = Counter(r.request_key for r in ledger.pages("search").collect())
    assert {k: r.replies for (kind, k), r in first.items() if kind == "search" and r.replies} == pages
    assert data.search_replies.count() == AudienceData(spark, small_dir).search_replies.count() + pages.total()
    again = fetching.fetch_missing(data, ledger.look_up)[1].collect()
    assert {(r.kind, r.lookup_key) for r in again} == {k for k, r in first.items() if r.pending}


def test_a_stopped_lookup_goes_on_after_its_last_stored_page(spark, tmp_path, monkeypatch):
    # The service is made up: key k has 7 pages, its page 5 fails at first, and the process stops at page 4.
    monkeypatch.setattr(ledgers, "ROUND", 3)
    calls, stop = tmp_path / "calls", tmp_path / "stop"
    calls.touch()
    stop.touch()

    def service(key, cursor, page_size):
        if cursor == "4" and stop.exists():
            raise SystemExit
        made = calls.read_text().split()
        calls.write_text(" ".join([*made, f"{key}{cursor}"]))
        if cursor == "5" and made.count("k5") < 2:
            return 500, None, None
        at = int(cursor or 0)
        return 200, json.dumps({"data": [{"id": f"{key}{at}"}]}), None if at == 6 else str(at + 1)

    keys = spark.createDataFrame([("k",)], "lookup_key string")
    folder = new_job_folder(spark, "test-stopped")
    ledger = CallLedger(spark, folder, live_service(service, partitions=1))
    with pytest.raises(Exception):
        ledger.look_up("search", keys)
    assert calls.read_text().split() == ["kNone", "k1", "k2", "k3"] and ledger.rounds() == 1
    stop.unlink()
    pages = CallLedger(spark, folder, live_service(service, partitions=1)).look_up("search", keys)
    assert calls.read_text().split() == ["kNone", "k1", "k2", "k3", "k3", "k4", "k5", "k5", "k5", "k6"]
    assert {r.event_id for r in decode_search_replies(pages).collect()} == {f"k{i}" for i in range(7)}
    assert pages.count() == 9 and pages.select("request_id").distinct().count() == 1


def queries_replay(spark, data_dir):
    return fetching.paged_lookup_service_replay(spark, data_dir).select("kind", "lookup_key").collect()


def test_attendee_pages_of_a_live_lookup_can_be_decoded(spark):
    def service(key, cursor, page_size):  # made up for the test
        return 200, json.dumps({"data": [{"id": f"u{key}", "name": "Ann"}]}), None
    keys = spark.createDataFrame([("e1",), ("e2",)], "key string")
    pages = paged_lookup(keys, service, key_name="event_id")
    assert {(r.event_id, r.user_id) for r in decode_attendee_replies(pages).collect()} == {("e1", "ue1"), ("e2", "ue2")}


def current_rows(changes):
    last = {}
    for c in sorted(changes, key=lambda c: (c.batch_id, c.change_id)):
        last[c.event_id] = c
    return Counter((c.event_id, c.name, c.attending_count, c.city, c.day, c.batch_id)
                   for c in last.values() if c.op != "delete")


def test_compaction_keeps_the_current_rows(spark, data_dir):
    want = current_rows(table(spark, data_dir, "catalog_changes"))
    for arrivals in (1, 4):
        assert Counter(map(tuple, compact_change_tables(spark, data_dir, arrivals).collect())) == want


def test_a_late_batch_brings_nothing_back(spark):
    schema = "change_id long, batch_id long, event_id string, op string, name string"
    changes = CompactedTable(spark, "event_id")
    old = spark.createDataFrame([(1, 1, "a", "upsert", "A"), (2, 1, "b", "upsert", "B")], schema)
    changes.add(old)
    changes.compact()
    changes.add(spark.createDataFrame([(3, 2, "a", "delete", None)], schema))
    before = changes.rows().collect()
    changes.compact()
    changes.compact()
    changes.add(old.withColumn("change_id", F.col("change_id") + 9))
    changes.add(old.limit(0))
    assert [r.event_id for r in changes.rows().collect()] == [r.event_id for r in before] == ["b"]
    changes.compact()
    reopened = CompactedTable(spark, "event_id", changes.root)
    assert reopened.rows().collect() == changes.rows().collect() and changes.rows().count() == 1
    assert sum(e.is_dir() for e in os.scandir(changes.root.removeprefix("file:"))) == 1
