"""Session helpers: the shared checkpoint folder and intermediate tables."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, configuring it if needed.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder of its own; on a
    cluster the setting must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagtrail-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    """Let the file system remove a table of this run when the session's process ends."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(where)


_scratch = threading.local()


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that materialize writes inside this block at its end.

    For work that is repeated for as long as a process runs, such as the
    batches of a stream.  Nothing read from those tables may be used later.
    """
    outer, _scratch.tables = getattr(_scratch, "tables", None), []
    try:
        yield
    finally:
        for path in _scratch.tables:
            where = spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)
        _scratch.tables = outer


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the checkpoint folder and return a
    frame reading it back.

    Used where a result is read more than once or where row placement must
    stay fixed between two passes.  Spark knows the table's size in bytes, by
    which it chooses broadcasts.  The table is on the checkpoint folder's
    shared storage, so a lost executor loses nothing, and the lineage ends
    there.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    if getattr(_scratch, "tables", None) is None:
        _delete_at_exit(spark, path)
    else:
        _scratch.tables.append(path)
    return spark.read.parquet(path)
