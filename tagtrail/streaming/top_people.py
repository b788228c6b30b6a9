"""The first people of a changing ranking, from a short stored list.

The list holds everybody up to some place in the ranking, many more than are
asked for.  People whose counts change are put in or taken out; all people are
ranked again only when too few are left.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.operators.attendees import PERSON, person_order
from tagtrail.operators.ordering import top_n
from tagtrail.sources.notes import read_note, replace_note

_COUNTED = "user_id string, user_name string, count bigint"


class TopPeople:
    """The first ``n`` people, kept at ``path`` in a list of at most ``held``."""

    def __init__(self, spark: SparkSession, path: str, n: int, held: int | None = None) -> None:
        self.spark, self.path, self.n, self.held = spark, path, n, held or 50 * n

    def update(self, changed: DataFrame, everybody: Callable[[], DataFrame]) -> DataFrame:
        """rank, user_id, user_name, count of the first people after a change.

        ``changed`` holds the new counts of people, 0 for those who leave.
        ``everybody`` gives all counts after the change; it is called only for
        the first list and when fewer than ``n`` people are left on the list
        while others are not on it.
        """
        note = read_note(self.spark, self.path)
        if note is not None:
            note = self._merge(note, changed)
        if note is None or note["end"] and len(note["people"]) < self.n:
            note = self._cut(self._first(everybody().select(*PERSON, "count").withColumn("_end", F.lit(False))), None)
        replace_note(self.spark, self.path, note)
        ranked = [(i + 1, *person) for i, person in enumerate(note["people"][:self.n])]
        return self.spark.createDataFrame(ranked, f"rank bigint, {_COUNTED}")

    def _merge(self, note: dict, changed: DataFrame) -> dict:
        listed = self.spark.createDataFrame([tuple(p) for p in note["people"]], _COUNTED)
        same = (F.col("c.user_id") == F.col("l.user_id")) & F.col("c.user_name").eqNullSafe(F.col("l.user_name"))
        moved = {(r.user_id, r.user_name) for r in
                 changed.alias("c").join(F.broadcast(listed.alias("l")), same, "left_semi").select(*PERSON).collect()}
        rows = [(*p, False) for p in note["people"] if (p[0], p[1]) not in moved]
        # The list's end takes part in the ranking: whoever comes after it stays out.
        rows += [(*note["end"], True)] if note["end"] else []
        stay = self.spark.createDataFrame(rows, f"{_COUNTED}, _end boolean")
        new = changed.where("count > 0").select(*PERSON, "count").withColumn("_end", F.lit(False))
        return self._cut(self._first(stay.unionByName(new)), note["end"])

    def _first(self, rows: DataFrame) -> list[tuple]:
        """The first people in ranking order, one more than the list may hold."""
        found = top_n(rows, [*person_order(), F.col("_end")], self.held + 1).collect()
        return [(r.user_id, r.user_name, r["count"], r["_end"]) for r in sorted(found, key=lambda r: r.rank)]

    def _cut(self, rows: list[tuple], end: list | None) -> dict:
        """The list up to its end, which is its last person once others had to stay out."""
        people = [list(r[:3]) for r in rows]
        ends = [i for i, r in enumerate(rows) if r[3]]
        if ends:
            return {"people": people[:ends[0]], "end": end}
        if len(people) > self.held:
            people = people[:self.held]
            end = people[-1]
        return {"people": people, "end": end}
