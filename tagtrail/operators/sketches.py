"""Mergeable summaries of the most frequent items.

A sketch keeps a bounded number of items with their counts, however many there
are.  Sketches of separate batches or days can be stored and merged later, so
counting again from the rows is never needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items that a sketch keeps.  Estimates are never too low, and too high by at
#: most 3.5 / TRACKED of all counted rows; with fewer items they are exact.
TRACKED = 10_000


def sketch_items(rows: DataFrame, item: Column, by: Sequence[str] = (), tracked: int = TRACKED) -> DataFrame:
    """One sketch per group of ``by`` (one for all rows without it), in column sketch."""
    return rows.select(*by, item.alias("_item")).where("_item IS NOT NULL").groupBy(*by).agg(
        F.expr(f"approx_top_k_accumulate(_item, {tracked})").alias("sketch"))


def merge_sketches(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One sketch per group of ``by`` that covers the rows of all its sketches."""
    return sketches.groupBy(*by).agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"))


def sketched_counts(sketches: DataFrame, by: Sequence[str] = (), tracked: int = TRACKED) -> DataFrame:
    """item and count_estimate of every item that a sketch still holds."""
    found = F.expr(f"approx_top_k_estimate(sketch, {tracked})")
    return sketches.select(*by, F.inline(found).alias("item", "count_estimate"))
