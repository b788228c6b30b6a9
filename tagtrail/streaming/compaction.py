"""A keyed table kept as one snapshot and the changes since.

Changes arrive in batches, in any order and more than once.  Compaction folds
the changes stored so far into a new snapshot, so reads stay proportional to
the table.  Deleted keys stay in the snapshot as marks: an old batch written
again later cannot bring them back.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtrail.session import checkpoint_dir
from tagtrail.sources.notes import delete_parts, read_note, replace_note, wrote
from tagtrail.sources.tables import read_table


class CompactedTable:
    """The current rows of a change log with columns ``key``, batch_id,
    change_id and op.

    A key's row is its change with the greatest batch_id, then change_id; op
    'delete' removes it.  The table lives in ``folder``, by default a new one
    under the session's checkpoint folder, and is opened again by naming that
    folder.  One process at a time writes and compacts it.
    """

    def __init__(self, spark: SparkSession, key: str, folder: str | None = None) -> None:
        self.spark, self.key = spark, key
        self.root = folder or f"{checkpoint_dir(spark).rstrip('/')}/compacted/{uuid.uuid4().hex}"

    def _parts(self) -> dict:
        return read_note(self.spark, f"{self.root}/current") or {"schema": None, "snapshot": None, "changes": []}

    def add(self, changes: DataFrame) -> None:
        """Store changes, parted by batch."""
        path, parts = f"{self.root}/changes-{uuid.uuid4().hex}", self._parts()
        changes.write.partitionBy("batch_id").parquet(wrote(path))
        replace_note(self.spark, f"{self.root}/current", parts | {
            "schema": parts["schema"] or json.loads(changes.schema.json()), "changes": [*parts["changes"], path]})

    def _latest(self) -> DataFrame:
        note = self._parts()
        if note["schema"] is None:
            raise ValueError(f"no changes were ever stored in {self.root}")
        # With the schema given, a part without rows can be read, too.
        schema = StructType.fromJson(note["schema"])
        parts = [self.spark.read.schema(schema).parquet(p) for p in [note["snapshot"], *note["changes"]] if p]
        rows = reduce(DataFrame.unionByName, parts)
        fields = [c for c in rows.columns if c != self.key]
        return rows.groupBy(self.key).agg(
            F.max_by(F.struct(*fields), F.struct("batch_id", "change_id")).alias("_row")).select(self.key, "_row.*")

    def compact(self) -> None:
        """Replace the snapshot and the changes by one new snapshot.

        The old parts go only once the table names the new snapshot; parts that
        another process wrote are left behind unused.  Frames read before that
        must be read anew.
        """
        parts = self._parts()
        if not parts["changes"]:
            return
        path = f"{self.root}/snapshot-{uuid.uuid4().hex}"
        self._latest().write.parquet(wrote(path))
        replace_note(self.spark, f"{self.root}/current", parts | {"snapshot": path, "changes": []})
        delete_parts(self.spark, [p for p in [parts["snapshot"], *parts["changes"]] if p])

    def rows(self) -> DataFrame:
        """The rows present now."""
        return self._latest().where("op <> 'delete'").drop("op", "change_id")


def compact_change_tables(spark: SparkSession, data_dir: str, arrivals: int = 4) -> DataFrame:
    """The current event catalog after its changes arrived in several parts, in
    the order of writing, with a compaction after each."""
    changes = read_table(spark, data_dir, "catalog_changes")
    first, last = changes.agg(F.min("change_id"), F.max("change_id")).first()
    table = CompactedTable(spark, "event_id")
    step = ((last or 0) - (first or 0)) // arrivals + 1
    for i in range(arrivals):
        start = (first or 0) + i * step
        table.add(changes.where(F.col("change_id").between(start, start + step - 1)))
        table.compact()
    return table.rows().select("event_id", "name", "attending_count", "city", "day", "batch_id")
