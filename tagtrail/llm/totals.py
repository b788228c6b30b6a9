"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.session import materialize


def running_totals(rows: DataFrame, group: str, order: Sequence[Column], value: str,
                   out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the same group.

    A window over a whole group would move a hot group into one task.  The
    rows are range partitioned by (group, order) instead, which splits large
    groups; totals per (partition, group) give each piece its start.  ``order``
    should tell rows apart; rows equal in it are interchangeable.  ``group``
    must not hold nulls.
    """
    # Written out, as a second evaluation could cut the ranges elsewhere.
    ranged = materialize(rows.repartitionByRange(F.col(group), *order)
                         .withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("_part", group).agg(F.sum(value).alias("_total"))
              .select("_part", group, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(starts, ["_part", group])
            .withColumn(out, F.col("_start") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("_part", "_start"))
