"""Exact copies by sorting whole texts.

Texts are range partitioned at sampled splitters and sorted by Spark, which
spills to disk as needed, so equal texts lie next to each other.  Every text is
then compared in full with the one before it.  Splitters hold only the head of
a text, its digest and the row's id: they stay short, and a text with very many
copies is spread over several partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.session import materialize

#: Characters of a text that a splitter holds.
HEAD = 64


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in one sorted partition.

    One more row at the end holds the first and the last text and the number of
    the last run, to continue runs over the partition's borders.
    """
    first = before = None
    row, run = 0, -1
    for batch in batches:
        n, text = len(batch), batch["text"]
        if not n:
            continue
        starts = np.ones(n, bool)
        starts[0] = run < 0 or text[0].as_py() != before
        starts[1:] = pc.not_equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        numbers = run + np.cumsum(starts)
        first = text[0].as_py() if run < 0 else first
        before, part, run = text[n - 1].as_py(), batch["part"], int(numbers[-1])
        none = pa.nulls(n, pa.string())
        yield pa.RecordBatch.from_arrays(
            [part, pa.array(numbers), pa.array(np.arange(row, row + n)), batch["doc_id"], batch["text_sha256"], none, none],
            ["part", "run", "row", "doc_id", "text_sha256", "first", "last"])
        row += n
    if run >= 0:
        yield pa.RecordBatch.from_arrays(
            [part[:1], pa.array([run]), pa.nulls(1, pa.int64()), pa.nulls(1, batch["doc_id"].type),
             pa.nulls(1, pa.string()), pa.array([first]), pa.array([before])],
            ["part", "run", "row", "doc_id", "text_sha256", "first", "last"])


def _continued(borders: DataFrame) -> DataFrame:
    """Per partition whose first run began earlier (part): the run's real place (from_part, from_run).

    Only numbers of partitions pass through the window, one row each.
    """
    order = Window.orderBy("part")
    places = borders.select("part", "run", F.lag("part").over(order).alias("before"))
    texts = borders.select(F.col("part").alias("before"), "last", F.col("run").alias("last_run"))
    joined = places.join(borders.select("part", "first"), "part").join(texts, "before", "left").select(
        "part", "before", "last_run", F.coalesce(F.col("first") == F.col("last"), F.lit(False)).alias("same"))
    # A run began in the partition before, unless it fills that one and goes on from there itself.
    whole = (F.lag("last_run").over(order).isNotNull() & (F.col("last_run") == 0) & F.lag("same").over(order))
    begins = F.when(F.col("same") & ~F.coalesce(whole, F.lit(False)), F.struct("before", "last_run"))
    return (joined.withColumn("_from", F.last(begins, ignorenulls=True).over(order)).where("same")
            .select("part", F.lit(0).cast("bigint").alias("run"), F.col("_from.before").alias("from_part"),
                    F.col("_from.last_run").alias("from_run")))


def mark_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Which rows of ``docs`` (doc_id, text) stay when every text is kept once.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty.  Of equal texts the row with the ``keep`` ('smallest' or
    'largest') doc_id stays; a null doc_id stays only where there is no other,
    and of rows with the same doc_id exactly one stays.  Returns, for every row,
    doc_id, keep_id (doc_id of the row that stays), group_size (number of rows
    with the text), kept and text_sha256 (of the lower-cased text).  An empty
    table gives an empty result; other columns play no part.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    text = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    keys = [F.substring("text", 1, HEAD), F.col("text_sha256"), F.col("doc_id")]
    ordered = (docs.select("doc_id", text.alias("text")).withColumn("text_sha256", F.sha2("text", 256))
               .repartitionByRange(*keys).sortWithinPartitions(*keys[:2], "text", "doc_id")
               .withColumn("part", F.spark_partition_id()))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    numbered = materialize(ordered.mapInArrow(
        _runs, f"part int, run bigint, row bigint, doc_id {id_type}, text_sha256 string, first string, last string"))

    rows = numbered.where(F.col("row").isNotNull()).drop("first", "last")
    place = F.struct("doc_id", "part", "row")
    if keep == "smallest":
        best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), place.alias("at")))["at"]
    else:
        best = F.max(place)
    runs = rows.groupBy("part", "run").agg(F.count("*").alias("size"), best.alias("best"))
    # A run lies in one partition, so no join or window below meets a large group.
    runs = runs.join(_continued(numbered.where(F.col("row").isNull())), ["part", "run"], "left").withColumn(
        "_group", F.struct(F.coalesce("from_part", "part").alias("part"), F.coalesce("from_run", "run").alias("run")))
    group = Window.partitionBy("_group")
    chosen = F.min(F.struct(F.col("best.doc_id").isNull().alias("no_id"), F.col("best").alias("at"))).over(group)["at"]
    runs = runs.select("part", "run", F.sum("size").over(group).alias("group_size"),
                       (chosen if keep == "smallest" else F.max("best").over(group)).alias("_best"))
    here = (F.col("_best.part") == F.col("part")) & (F.col("_best.row") == F.col("row"))
    return rows.join(runs, ["part", "run"]).select(
        "doc_id", F.col("_best.doc_id").alias("keep_id"), "group_size", here.alias("kept"), "text_sha256")
