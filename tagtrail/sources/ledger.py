"""Fetched replies in storage that outlives a session, with every call on record.

A lookup follows its pages in rounds of a bounded number of calls.  Each round is
written as one part of the ledger before the next begins, so a lost task or a
stopped job goes on after the last stored page, and a lookup that has ended is
never made again.
"""

from __future__ import annotations

import datetime as dt
import itertools
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.session import materialize
from tagtrail.sources.lookup import Fetch, Progress, digest, follow, new_lookups, replay_calls
from tagtrail.sources.notes import read_note, replace_note, wrote

#: Calls for one key between two writes of the ledger.
ROUND = 20
#: A call: the page asked for, the reply, and on a lookup's last call whether it reached the last page.
CALL = ("kind string, lookup_key string, call_no bigint, page_no int, cursor string, page_id string, fetched_at timestamp, "
        "http_status int, next_cursor string, body string, complete boolean")
_COLUMNS = [column.split()[0] for column in CALL.split(", ")]
#: Makes the next calls (see CALL) of open lookups (see lookup.OPEN).
Service = Callable[[DataFrame], DataFrame]


def live_service(fetch: Fetch, page_size: int | None = None, retries: int = 2, backoff: float = 0.0,
                 partitions: int | None = None) -> Service:
    """A service that is called on the executors, by at most ``partitions`` tasks at a time."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lookup in itertools.chain.from_iterable(b.itertuples() for b in batches):
            start = Progress(lookup.page_no, lookup.cursor, lookup.called, lookup.failures)
            rows = []
            for page_no, cursor, reply, complete in itertools.islice(
                    follow(lookup.lookup_key, fetch, page_size, retries, backoff, start), ROUND):
                call_no, (status, body, following) = lookup.calls + len(rows) + 1, reply or (None, None, None)
                page_id = digest(lookup.kind, lookup.lookup_key, str(call_no), uuid.uuid4().hex) if reply else None
                rows.append((lookup.kind, lookup.lookup_key, call_no, page_no, cursor, page_id,
                             dt.datetime.now(dt.timezone.utc), status, following, body, complete))
            yield pd.DataFrame(rows, columns=_COLUMNS, dtype=object)

    def call(open_lookups: DataFrame) -> DataFrame:
        n = partitions or open_lookups.sparkSession.sparkContext.defaultParallelism
        return open_lookups.repartition(n, "lookup_key").mapInPandas(run, CALL)
    return call


def recorded_service(replies: DataFrame) -> Service:
    """A service that answers with recorded replies."""
    def call(open_lookups: DataFrame) -> DataFrame:
        wanted = replies.join(open_lookups.select("kind", "lookup_key"), ["kind", "lookup_key"], "left_semi")
        pages = wanted.select("reply_id", "fetched_at", "http_status", "next_cursor", "body")
        return replay_calls(open_lookups, wanted, ROUND).join(pages, "reply_id", "left").withColumnRenamed(
            "reply_id", "page_id").select(*_COLUMNS)
    return call


class CallLedger:
    """All calls made so far to ``service``, stored in ``folder``.

    One process at a time adds to a ledger; it is opened again by its folder.
    """

    def __init__(self, spark: SparkSession, folder: str, service: Service) -> None:
        self.spark, self.folder, self.service = spark, folder.rstrip("/"), service

    def _parts(self) -> list[str]:
        return (read_note(self.spark, f"{self.folder}/current") or {"parts": []})["parts"]

    def rounds(self) -> int:
        """Number of rounds stored so far."""
        return len(self._parts())

    def calls(self, since: int = 0) -> DataFrame:
        """Every stored call of the rounds after the first ``since``."""
        parts = self._parts()[since:]
        return self.spark.read.schema(CALL).parquet(*parts) if parts else self.spark.createDataFrame([], CALL)

    def pages(self, kind: str, since: int = 0) -> DataFrame:
        """The replies received, laid out as the stored reply table of their kind.

        All pages of one lookup share a request_id.
        """
        key = "request_key" if kind == "search" else "event_id"
        return self.calls(since).where((F.col("kind") == kind) & F.col("page_id").isNotNull()).select(
            "page_id", F.md5(F.concat_ws("\x1f", F.lit(self.folder), "kind", "lookup_key")).alias("request_id"),
            F.col("lookup_key").alias(key), "page_no", "fetched_at", "http_status", "body")

    def _open(self, keys: DataFrame) -> DataFrame:
        """The lookups of ``keys`` (kind, lookup_key) that have not ended, with their progress."""
        keys = keys.select("kind", "lookup_key").distinct()
        by_page = (self.calls().join(keys, ["kind", "lookup_key"], "left_semi").groupBy("kind", "lookup_key", "page_no")
                   .agg(F.count(F.lit(1)).alias("made"), F.bool_or(F.col("complete").isNotNull()).alias("ended"),
                        F.max_by(F.struct("http_status", "cursor", "next_cursor"), "call_no").alias("last")))
        made = by_page.groupBy("kind", "lookup_key").agg(
            F.sum("made").alias("calls"), F.bool_or("ended").alias("ended"), F.collect_list("last.cursor").alias("called"),
            F.max_by(F.struct("page_no", "made", "last"), "page_no").alias("at"))
        read = F.col("at.last.http_status") == 200
        going_on = made.where(~F.col("ended")).select(
            "kind", "lookup_key", "calls", (F.col("at.page_no") + read.cast("int")).alias("page_no"),
            F.when(read, F.col("at.last.next_cursor")).otherwise(F.col("at.last.cursor")).alias("cursor"), "called",
            F.when(read, 0).otherwise(F.col("at.made")).cast("int").alias("failures"))
        return new_lookups(keys.join(made, ["kind", "lookup_key"], "left_anti")).unionByName(going_on)

    def look_up(self, kind: str, keys: DataFrame) -> DataFrame:
        """The pages of every key in ``keys`` (lookup_key), calling for what is not stored yet."""
        wanted = keys.select(F.lit(kind).alias("kind"), "lookup_key")
        while not (going_on := materialize(self._open(wanted))).isEmpty():
            part = wrote(f"{self.folder}/round-{uuid.uuid4().hex}")
            self.service(going_on).write.option("compression", "zstd").parquet(part)
            replace_note(self.spark, f"{self.folder}/current", {"parts": [*self._parts(), part]})
        pages = self.pages(kind)
        key = "request_key" if kind == "search" else "event_id"
        return pages.join(keys.select(F.col("lookup_key").alias(key)).distinct(), key, "left_semi").select(pages.columns)
