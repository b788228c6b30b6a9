"""Following a paged external lookup on the executors.

A lookup service answers one key page by page: each reply carries a cursor
for the next page, or none on the last page.  ``paged_lookup`` spreads the
distinct keys over tasks and follows every page of every key inside the
task, so no key or page passes through the driver.  The pages come out in
the layout of the stored reply tables and can be decoded like them.
``replay_lookups`` follows the same pages against recorded replies.

The caller supplies ``fetch(key, cursor, page_size) -> (status, body,
next_cursor)``, or None when there is no answer; it must be importable or
picklable on the executors.  Tasks may be retried, so a fetch should be safe
to repeat.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import itertools
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Reply = tuple[int, "str | None", "str | None"]
Fetch = Callable[[str, "str | None", "int | None"], "Reply | None"]

PAGE_COLUMNS = ["page_id", "request_id", "request_key", "page_no", "fetched_at", "http_status", "body"]
#: Pages that a task holds before it passes them on.
_PAGES_HELD = 64


def digest(*parts: str) -> str:
    return hashlib.md5("\x1f".join(parts).encode("utf-8")).hexdigest()


@dataclass
class Progress:
    """How far a lookup has come: the next call's page and cursor, the cursors
    called before, and the failed calls for the next one."""

    page_no: int = 0
    cursor: str | None = None
    called: Sequence[str] = ()
    failures: int = 0


def follow(key: str, fetch: Fetch, page_size: int | None = None, retries: int | None = 2, backoff: float = 0.0,
           start: Progress = Progress()) -> Iterator[tuple[int, str | None, Reply | None, bool | None]]:
    """(page number, cursor, reply, complete) of every call for one key, failed calls included.

    After any status but 200 the same page is asked for again, up to
    ``retries`` more times (None: until there is no answer, which gives a null
    reply).  ``complete`` is null until the last call, then whether the last
    page was reached.  A cursor that was called before ends the lookup, so a
    looping service cannot trap a task.
    """
    page_no, cursor, failures = start.page_no, start.cursor, start.failures
    called = {None, cursor, *start.called}
    while True:
        try:
            reply = fetch(key, cursor, page_size)
        except Exception as exc:
            reply = 599, f'{{"error": {{"type": "{type(exc).__name__}"}}}}', None
        if reply is None:
            complete = False
        elif reply[0] == 200:
            complete = True if reply[2] is None else False if reply[2] in called else None
        else:
            complete = False if failures == retries else None
        yield page_no, cursor, reply, complete
        if complete is not None:
            return
        if reply[0] == 200:
            page_no, cursor, failures = page_no + 1, reply[2], 0
            called.add(cursor)
        else:
            time.sleep(backoff * 2 ** failures)
            failures += 1


def paged_lookup(keys: DataFrame, fetch: Fetch, key_col: str = "key", page_size: int | None = None,
                 partitions: int | None = None, retries: int = 2, backoff: float = 0.0,
                 run_token: str | None = None, key_name: str = "request_key") -> DataFrame:
    """Every page of ``fetch`` for each distinct key of ``keys[key_col]``.

    Keys are de-duplicated first, so each is looked up once, and spread
    over ``partitions`` tasks, which bounds the number of concurrent
    callers.  Failed replies are stored as pages of the same number.  Each
    call of this function gives every key a request id of its own, unless
    ``run_token`` repeats an earlier one.  ``key_name`` names the key's column:
    ``event_id`` for attendee lists.  The frame is lazy, so write it before
    using it twice; otherwise the service is called again.
    """
    token = run_token or uuid.uuid4().hex
    n = partitions or keys.sparkSession.sparkContext.defaultParallelism
    distinct = keys.select(F.col(key_col).cast("string").alias("key")).where(
        F.col("key").isNotNull()).distinct().repartition(n, "key")

    def pages(key: str) -> Iterator[tuple]:
        request_id = digest(token, key)
        for call_no, (page_no, _, reply, _) in enumerate(follow(key, fetch, page_size, retries, backoff)):
            if reply is not None:
                now = dt.datetime.now(dt.timezone.utc)
                yield digest(request_id, str(call_no)), request_id, key, page_no, now, int(reply[0]), reply[1]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = (page for batch in batches for key in batch["key"] for page in pages(key))
        while held := list(itertools.islice(found, _PAGES_HELD)):
            yield pd.DataFrame(held, columns=PAGE_COLUMNS)

    return distinct.mapInPandas(
        run, "page_id string, request_id string, request_key string, page_no int, fetched_at timestamp, "
             "http_status int, body string").withColumnRenamed("request_key", key_name)


#: Lookups to go on with: one row per key, as in Progress, with the number of calls made.
OPEN = "kind string, lookup_key string, calls bigint, page_no int, cursor string, called array<string>, failures int"
#: Replayed calls, as they leave a task.
_REPLAYED = pa.schema([("kind", pa.string()), ("lookup_key", pa.string()), ("call_no", pa.int64()), ("page_no", pa.int32()),
                       ("cursor", pa.string()), ("reply_id", pa.string()), ("complete", pa.bool_())])


def replay_calls(open_lookups: DataFrame, replies: DataFrame, limit: int | None = None) -> DataFrame:
    """The next calls of every open lookup (see OPEN), answered by recorded ``replies``.

    Successive calls with one cursor get its replies in order of attempt, then
    reply_id.  Returns kind, lookup_key, call_no, page_no, cursor, reply_id (null
    where no reply was left) and complete, whether the lookup reached its last
    page: the same on all rows of a lookup, and null when ``limit`` calls were
    not enough.  Cursors are followed without the bodies of the replies.
    """
    def replayed(lookup: dict) -> Iterator[tuple]:
        start = Progress(lookup["page_no"], lookup["cursor"], lookup["called"], lookup["failures"])
        left = defaultdict(list)
        for answer in lookup["answers"] or ():
            left[answer["cursor"]].append(answer)
        del left[start.cursor][len(left[start.cursor]) - start.failures:]
        received = []

        def fetch(key: str, cursor: str | None, page_size: int | None) -> Reply | None:
            received.append(left[cursor].pop() if left[cursor] else None)
            return received[-1] and (received[-1]["http_status"], None, received[-1]["next_cursor"])

        made = list(itertools.islice(follow(lookup["lookup_key"], fetch, retries=None, start=start), limit))
        for i, ((page_no, cursor, _, _), got) in enumerate(zip(made, received)):
            yield (lookup["kind"], lookup["lookup_key"], lookup["calls"] + i + 1, page_no, cursor,
                   got and got["reply_id"], made[-1][3])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [dict(zip(_REPLAYED.names, row)) for lookup in batch.to_pylist() for row in replayed(lookup)]
            yield pa.RecordBatch.from_pylist(rows, _REPLAYED)

    # One row per key holds its replies, last attempt first.
    answers = replies.groupBy(F.col("kind").alias("_kind"), F.col("lookup_key").alias("_key")).agg(F.sort_array(
        F.collect_list(F.struct("attempt", "reply_id", "cursor", "http_status", "next_cursor")), asc=False).alias("answers"))
    same = F.col("kind").eqNullSafe(F.col("_kind")) & F.col("lookup_key").eqNullSafe(F.col("_key"))
    # A given number of tasks: Spark would join these few bytes into one task, however many lookups they hold.
    spread = open_lookups.join(answers, same, "left").drop("_kind", "_key").repartition(
        open_lookups.sparkSession.sparkContext.defaultParallelism, "kind", "lookup_key")
    return spread.mapInArrow(run, "kind string, lookup_key string, call_no bigint, page_no int, cursor string, "
                                  "reply_id string, complete boolean")


def replay_lookups(replies: DataFrame) -> DataFrame:
    """Look up every (kind, lookup_key) of ``replies`` with these recorded
    replies as the service.

    Returns one row per reply received: reply_id, kind, lookup_key, page_no,
    call_no, fetched_at, http_status, body and complete (see replay_calls).
    """
    calls = replay_calls(new_lookups(replies), replies)
    return calls.join(replies.select("reply_id", "fetched_at", "http_status", "body"), "reply_id").select(
        "reply_id", "kind", "lookup_key", "page_no", "call_no", "fetched_at", "http_status", "body", "complete")


def new_lookups(keys: DataFrame) -> DataFrame:
    """Every distinct (kind, lookup_key) as a lookup without calls (see OPEN)."""
    return keys.select(
        "kind", "lookup_key", F.lit(0).cast("bigint").alias("calls"), F.lit(0).alias("page_no"),
        F.lit(None).cast("string").alias("cursor"), F.array().cast("array<string>").alias("called"),
        F.lit(0).alias("failures")).distinct()
