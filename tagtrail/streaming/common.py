"""Stream sources, job folders and change-log tables.

Keyed results (a catalog row per event, a tag set per city and day) are
kept by Spark's streaming state and written in update mode.  Each
micro-batch writes its changed rows into its own batch folder, replacing
that folder when the batch is run again after a restart, so the write is
idempotent.  The current table is the latest change of every key; older
batches are folded together, so reading it takes a bounded number of folders.

Operator state is kept in RocksDB on the executors' disks instead of their
heap, and saved to the job's checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tagtrail.session import checkpoint_dir
from tagtrail.sources.notes import delete_parts, folders, read_note, replace_note, wrote

BATCH_COL = "batch_id"
#: Batches of a table that may stand alone before they are folded together.
OPEN_BATCHES = 8
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally only
    those whose name matches ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a streaming job, under the session's
    checkpoint folder.  Pass the same folder again to resume a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{job}-{uuid.uuid4().hex}"


def run_to_end(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a streaming query with its checkpoint folder; with
    ``available_now`` it processes everything present and stops, else it goes
    on as input arrives."""
    spark = SparkSession.active()
    if not spark.conf.get(_STATE_STORE, ""):
        spark.conf.set(_STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    w = writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for the streaming queries to stop; raise if one failed."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")


def write_batch(df: DataFrame, root: str, batch_id: int, keys: Sequence[str] | None = None,
                deleted: str | None = None, sort_by: str | None = None,
                fold: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Write one micro-batch's rows into its own folder, replacing it.

    With ``keys``, older batches are folded into one part with the latest row
    of every key once there are more than OPEN_BATCHES of them, so a read opens
    a bounded number of folders.  ``fold`` picks the rows that stay in another way.
    With ``sort_by``, a part's files hold separate ranges of that column, so
    that a filter on it skips most of them.
    """
    _sorted(df, sort_by).write.mode("overwrite").parquet(wrote(f"{root}/{BATCH_COL}={batch_id}"))
    if keys or fold:
        _fold(df.sparkSession, root, df.schema, batch_id, fold or (lambda rows: latest_changes(rows, keys, deleted)), sort_by)


def _sorted(df: DataFrame, column: str | None) -> DataFrame:
    return df.repartitionByRange(column).sortWithinPartitions(column) if column else df


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    prefix = f"{BATCH_COL}="
    return [int(name[len(prefix):]) for name in folders(spark, root) if name.startswith(prefix)]


def _parts(spark: SparkSession, root: str) -> tuple[dict, list[int]]:
    """The note on the folded batches of a table, and the batches that stand alone."""
    folded = read_note(spark, f"{root}-folded/current") or {"part": None, "upto": -1, "replaced": []}
    return folded, sorted(b for b in _batch_ids(spark, root) if b > folded["upto"])


def _read(spark: SparkSession, root: str, schema: StructType, part: str | None, batches: list[int]) -> DataFrame:
    full = StructType([f for f in schema.fields if f.name != BATCH_COL] + [StructField(BATCH_COL, LongType())])
    rows = spark.createDataFrame([], full)
    if batches:
        rows = spark.read.schema(full).option("basePath", root).parquet(*[f"{root}/{BATCH_COL}={b}" for b in batches])
    return rows.unionByName(spark.read.schema(full).parquet(part)) if part else rows


def _fold(spark: SparkSession, root: str, schema: StructType, batch_id: int, latest: Callable[[DataFrame], DataFrame],
          sort_by: str | None) -> None:
    """Fold all batches before ``batch_id`` into one part.

    Only the last batch can be written again after a stop, so it stays alone.
    Folders replaced now are deleted with the next fold: tables read by then
    may still be in use.
    """
    folded, batches = _parts(spark, root)
    older = [b for b in batches if b < batch_id]
    if len(older) <= OPEN_BATCHES:
        return
    part = wrote(f"{root}-folded/{uuid.uuid4().hex}")
    _sorted(latest(_read(spark, root, schema, folded["part"], older)), sort_by).write.parquet(part)
    replaced = [f"{root}/{BATCH_COL}={b}" for b in older] + ([folded["part"]] if folded["part"] else [])
    replace_note(spark, f"{root}-folded/current", {"part": part, "upto": older[-1], "replaced": replaced})
    delete_parts(spark, folded["replaced"])


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All rows written by write_batch under ``root`` that may still count, with
    their batch id; an empty frame when nothing was written yet."""
    folded, batches = _parts(spark, root)
    return _read(spark, root, schema, folded["part"], batches)


def latest_changes(changes: DataFrame, keys: Sequence[str], deleted: str | None = None) -> DataFrame:
    """Latest change of every key with its batch id, without rows whose ``deleted`` flag is set."""
    w = Window.partitionBy(*keys).orderBy(F.desc(BATCH_COL))
    latest = changes.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return latest.where(~F.col(deleted)) if deleted else latest


def current_rows(changes: DataFrame, keys: Sequence[str], deleted: str | None = None) -> DataFrame:
    """The rows of a change table as they are now, without the ``deleted`` flag."""
    latest = latest_changes(changes, keys, deleted).drop(BATCH_COL)
    return latest.drop(deleted) if deleted else latest


def next_batch_id(spark: SparkSession, root: str) -> int:
    """One more than the largest batch number under ``root`` (1 when there is
    none).  Counted from folder names, so batches that wrote no rows still take
    their number."""
    folded, batches = _parts(spark, root)
    return max([*batches, folded["upto"], 0]) + 1
