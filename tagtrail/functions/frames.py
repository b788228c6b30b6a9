"""Frame helpers around expression evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_columns_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The columns are produced by a generator over a one-element array.
    Filters and projections that refer to them stay above the generator, so
    the optimizer never substitutes a costly expression (a regex split, a
    JSON parse) into several places of the plan.
    """
    fields = [c.alias(name) for name, c in cols.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
