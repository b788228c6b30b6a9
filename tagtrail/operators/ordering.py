"""Global positions in a total order, computed without a single-task sort.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
Here the rows are range partitioned on the order instead, sorted within each
partition, and stamped with an id whose high bits are the partition number.
A table with one row per partition then gives each partition's offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.session import materialize

_ROW_BITS = 33


def with_offsets(df: DataFrame, order: Sequence[Column], weight: Column | None = None,
                 out: str = "offset", partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over all rows strictly before each
    row in ``order`` (the number of earlier rows when no weight is given).

    ``order`` must be a total order for the positions to be unique.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    stamped = (
        df.withColumn("_w", w)
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    # Fix the partition contents and ids before reading them twice.
    stamped = materialize(stamped)
    stamped = stamped.withColumn("_part", F.shiftright("_id", _ROW_BITS))
    totals = stamped.groupBy("_part").agg(F.sum("_w").alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: small enough for a single task and a broadcast.
    starts = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    if weight is None:
        local = F.col("_id") - F.shiftleft("_part", _ROW_BITS)
        result = stamped.join(F.broadcast(starts), "_part").withColumn(out, F.col("_start") + local)
    else:
        result = (
            stamped.join(F.broadcast(starts), "_part")
            .withColumn(out, F.col("_start") + F.coalesce(F.sum("_w").over(within), F.lit(0)))
        )
    return result.drop("_w", "_id", "_part", "_start")


def with_rank(df: DataFrame, order: Sequence[Column], out: str = "rank",
              partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order``."""
    ranked = with_offsets(df, order, out="_offset", partitions=partitions)
    return ranked.withColumn(out, F.col("_offset") + 1).drop("_offset")


def top_n(df: DataFrame, order: Sequence[Column], n: int, out: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based rank.

    The limit is planned as a partial top-n in every task followed by one
    merge of at most ``n`` rows per task.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
