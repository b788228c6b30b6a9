"""Small files that name the parts of a stored table in use.

A stored table changes by writing new parts next to the old ones and then
replacing its note in one step.  A reader or a restarted job finds the table as
it was before or after the change, never in between.
"""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

#: Parts written by this process: the only ones that it may delete.
_written: set[str] = set()


def _place(spark: SparkSession, path: str) -> tuple[Any, Any]:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def read_note(spark: SparkSession, path: str) -> dict | None:
    """The note stored at ``path``; None when there is none yet."""
    files, where = _place(spark, path)
    if not files.exists(where):
        return None
    stream = files.open(where)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def replace_note(spark: SparkSession, path: str, note: dict) -> None:
    """Store ``note`` at ``path``, in place of an older one."""
    files, where = _place(spark, path)
    _, new = _place(spark, f"{path}.new")
    stream = files.create(new, True)
    stream.write(json.dumps(note).encode())
    stream.close()
    fs = spark._jvm.org.apache.hadoop.fs
    option = spark.sparkContext._gateway.new_array(getattr(fs, "Options$Rename"), 1)
    option[0] = getattr(fs, "Options$Rename").OVERWRITE
    fs.FileContext.getFileContext(where.toUri(), spark._jsc.hadoopConfiguration()).rename(new, where, option)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none when it does not exist."""
    files, where = _place(spark, path)
    if not files.exists(where):
        return []
    return [s.getPath().getName() for s in files.listStatus(where) if s.isDirectory()]


def wrote(path: str) -> str:
    """Remember a part as written by this process; returns its path."""
    _written.add(path)
    return path


def delete_parts(spark: SparkSession, paths: list[str]) -> None:
    """Delete those parts that this process wrote; older ones stay unused."""
    for path in _written.intersection(paths):
        files, where = _place(spark, path)
        files.delete(where, True)
        _written.discard(path)
