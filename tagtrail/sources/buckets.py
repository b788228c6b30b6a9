"""Rows stored in buckets by a key, so that joins on the key leave them in place.

Joining attendee lists with the events of the day would otherwise move all
lists over the network each time.  Stored in buckets by event, they are read
where they are, and only the much smaller side moves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.session import materialize, temporary_tables
from tagtrail.sources.notes import delete_parts, read_note, replace_note, wrote

#: Rows of one key beyond which it is stored outside the buckets, where a join can split it.
MANY_ROWS = 5_000_000


class BucketedRows:
    """The rows stored in ``folder`` by ``key``, opened again by naming the folder.

    One task reads a whole bucket.  Keys with more than ``many`` rows would make
    it too large, so their rows are kept in ordinary files.  Rows without a key
    are stored, but join with nothing.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int | None = None,
                 many: int = MANY_ROWS) -> None:
        self.spark, self.folder, self.key, self.many = spark, folder.rstrip("/"), key, many
        # With fewer buckets than a join has partitions, Spark may move the rows after all.
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows`` in place of those stored before."""
        before = read_note(self.spark, f"{self.folder}/current")
        name = f"bucketed_{uuid.uuid4().hex}"
        path = f"{self.folder}/{name}"
        with temporary_tables(self.spark):
            rows = materialize(rows)
            frequent = materialize(rows.groupBy(self.key).count().where(F.col("count") > self.many).select(self.key))
            (rows.join(frequent, self.key, "left_anti").select(rows.columns).repartition(self.buckets, self.key)
             .write.bucketBy(self.buckets, self.key).sortBy(self.key).option("path", wrote(path)).saveAsTable(name))
            rows.join(frequent, self.key, "left_semi").select(rows.columns).write.parquet(wrote(f"{path}-frequent"))
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        replace_note(self.spark, f"{self.folder}/current",
                     {"name": name, "path": path, "columns": columns, "buckets": self.buckets})
        if before:
            self.spark.sql(f"DROP TABLE IF EXISTS {before['name']}")
            delete_parts(self.spark, [before["path"], f"{before['path']}-frequent"])

    def parts(self) -> tuple[DataFrame, DataFrame]:
        """The rows in buckets and those of very frequent keys."""
        note = read_note(self.spark, f"{self.folder}/current")
        if note is None:
            raise ValueError(f"no rows were ever stored in {self.folder}")
        if not self.spark.catalog.tableExists(note["name"]):  # stored by an earlier session
            self.spark.sql(f"CREATE TABLE {note['name']} ({note['columns']}) USING parquet CLUSTERED BY (`{self.key}`) "
                           f"SORTED BY (`{self.key}`) INTO {note['buckets']} BUCKETS LOCATION '{note['path']}'")
        return self.spark.table(note["name"]), self.spark.read.schema(note["columns"]).parquet(f"{note['path']}-frequent")

    def join(self, others: DataFrame) -> DataFrame:
        """The stored rows joined with ``others`` on the key."""
        bucketed, frequent = self.parts()
        return bucketed.join(others, self.key).unionByName(frequent.join(others, self.key))
