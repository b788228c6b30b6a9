"""A hand-worked input set, small enough to check every result by hand.

All rows are made up for the tests: log lines with a user agent holding
spaces, a trailing tab, an unknown city, an unknown tag-list id and a
too-short line; dictionaries with a trailing comma, a repeated header, a
repeated id and an empty list; reply pages with a null entry, a server
error, a truncated body and a retried request.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from tagtrail.schemas import ATTENDEE_REPLIES, BID_LOG, DICTIONARY_FILE, SEARCH_REPLIES

T = "\t"
FILL = T.join(["f"] * 12)


def log_line(bid: str, ts: str, agent: str, city: str, tags: str, tail: str = "") -> str:
    return T.join([bid, ts, agent, city, FILL, tags, "x"]) + tail


LOG_LINES = [
    ("c1/bid.20161003.log", 1, log_line("b1", "20161003101500", "UA", "10", "1")),
    ("c1/bid.20161003.log", 2, log_line("b2", "20161003235959", "UA with spaces", "10", "2")),
    ("c1/bid.20161004.log", 1, log_line("b3", "20161004000000", "UA", "20", "3", T)),
    ("c1/bid.20161004.log", 2, log_line("b4", "20161004120000", "UA", "99", "1")),
    ("c1/bid.20161005.log", 1, log_line("b5", "20161005080000", "UA", "10", "5")),
    ("c1/bid.20161006.log", 1, log_line("b6", "20161006080000", "UA", "10", "77")),
    ("c1/bid.20161006.log", 2, "too short"),
    # a copy of b1 delivered again in a later file
    ("c1/bid.20161006.log", 3, log_line("b1", "20161003101500", "UA", "10", "1")),
]

TAG_LINES = ["id\ttags", "1\tjazz,food\tON", "2\tfood,art,\tON", "3\told", "id\ttags",
             "3\tchess", "4\tunused", "5\t,"]
CITY_LINES = ["id\tcity", "10\tBoston", "20\tNew York", "x\tBad"]


def event(eid, name, desc, count, city, start):
    e = {"id": eid, "name": name}
    if desc is not None:
        e["description"] = desc
    if count is not None:
        e["attending_count"] = count
    if city is not None:
        e["place"] = {"name": "Hall", "location": {"city": city}}
    if start is not None:
        e["start_time"] = start
    return e


E1 = event("e1", "Jazz night", "The jazz and the JAZZ 2016 3rd café", 10, "Boston", "2016-10-05T19:00:00+0000")
E2 = event("e2", "Jazz food fair", None, 5, "Boston", "2016-10-05T21:00:00+0000")
E3 = event("e3", "Open day", "Chess for you", 7, None, None)
E4 = event("e4", "Party", "unused", 99, "Boston", "2016-10-05T22:00:00+0000")
E2_OLD = event("e2", "Jazz food fair", "old text", 1, "Paris", "2016-10-01")

AT = dt.datetime(2016, 10, 2, 12, 0)


def page(pid, rid, key, no, status, body, minutes=0):
    return (pid, rid, key, no, AT + dt.timedelta(minutes=minutes), status, body)


SEARCH_PAGES = [
    page("p01", "r1", "jazz", 0, 200, json.dumps({"data": [E1, None], "paging": {"next": "u"}})),
    page("p02", "r1", "jazz", 1, 200, json.dumps({"data": [E2]})),
    page("p03", "r2", "food", 0, 500, '{"error": {"message": "busy"}}'),
    page("p04", "r2", "food", 0, 200, json.dumps({"data": [E2_OLD]}), minutes=-60),
    page("p05", "r3", "chess", 0, 200, json.dumps({"data": [E3]})),
    page("p06", "r4", "art", 0, 200, json.dumps({"data": [E4]})),
    page("p07", "r5", "old", 0, 200, '{"data": [{"id": "e9"'),
    page("p08", "r6", "food", 0, 200, json.dumps({"data": [E2]}), minutes=5),
    page("p09", "r7", "unused", 0, 200, json.dumps({"data": []})),
]


def people(*pairs):
    return json.dumps({"data": [{"id": i, "name": n} for i, n in pairs]})


ATTENDEE_PAGES = [
    page("a01", "q1", "e1", 0, 200, people(("u1", "Ann"), ("u2", "Bob"))),
    page("a02", "q2", "e2", 0, 200, people(("u1", "Ann"), ("u3", "Ann"))),
    page("a03", "q3", "e3", 0, 200, people(("u2", "Bob"))),
    page("a04", "q4", "e4", 0, 200, people(("u4", "Dee"))),
    page("a05", "q5", "e3", 0, 504, None),
]


def write_hand_case(spark, folder: str | None = None) -> str:
    folder = folder or tempfile.mkdtemp(prefix="tagtrail-hand-")
    tables = {
        "bid_log": (LOG_LINES, BID_LOG),
        "keyword_file": ([(i + 1, v) for i, v in enumerate(TAG_LINES)], DICTIONARY_FILE),
        "city_file": ([(i + 1, v) for i, v in enumerate(CITY_LINES)], DICTIONARY_FILE),
        "search_replies": (SEARCH_PAGES, SEARCH_REPLIES),
        "attendee_replies": (ATTENDEE_PAGES, ATTENDEE_REPLIES),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
