"""Mixing text sources to target weights.

Every source gets a budget of words.  Whole epochs of the source come first;
the rest of the budget is a weighted sample without replacement after
Efraimidis and Spirakis: each document draws an exponential key divided by its
quality, and documents are taken in key order until their summed sizes reach
the budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.llm.totals import running_totals
from tagtrail.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
_ODD_SIGNS = r"[0-9#$%&*+/<=>@\\^_`{|}~\[\]]"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def text_quality(text: Column) -> Column:
    """From 1 for plain prose down to 0.1 as digits and signs take over."""
    signs = F.regexp_count(text, F.lit(_ODD_SIGNS)) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.lit(0.1), 1 - 3 * F.coalesce(signs, F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float,
                   whole_epochs: float = 0) -> DataFrame:
    """Word budgets of the sources in ``sizes`` (source, source_size).

    The sources, by code point with null last, take ``weights`` in turn.
    Together they get ``share`` times all words: ``whole_epochs`` of each
    source, then the rest by weight.  No budget exceeds ``most`` times its
    source; what it cannot use goes to the others by weight.  Adds source_no
    and target.  One row per source meets in one task, no documents.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    named = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1)
    rooms = named.select("*", weight.alias("_weight"), ((most - whole_epochs) * F.col("source_size")).alias("_room"),
                         ((share - whole_epochs) * F.sum("source_size").over(everything)).alias("_spread"))
    # In order of room per weight, a source is full if the level that the
    # sources from it onwards could share lies above its own room.
    order = Window.orderBy(F.col("_room") / F.col("_weight"), "source_no")
    before = F.coalesce(F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onwards = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = rooms.withColumn("_level", (F.col("_spread") - before) / onwards)
    open_level = F.when(F.col("_room") / F.col("_weight") > F.col("_level"), F.col("_level"))
    level = F.max(open_level).over(everything)
    share_of = F.least(F.col("_room"), F.coalesce(level * F.col("_weight"), F.col("_room")))
    return levels.select("source", "source_no", "source_size",
                         (whole_epochs * F.col("source_size") + share_of).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                whole_epochs: float = 0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source).

    Returns doc_id, source, size (words), source_size, target, copies and
    taken (copies times size), one row per input row.  The same rows and seed
    give the same mix in any order or partitioning.  Null texts have size 0,
    null sources form one source, and sources without words take nothing.
    """
    # Never 0 or 1, so the logarithm is finite.
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                   (-F.log(uniform) / text_quality(F.col("text"))).alias("_key")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, share, most, whole_epochs))
    t = targets.withColumnRenamed("source", "_source")
    placed = rows.join(t, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    ordered = running_totals(placed, "source_no", [F.col("_key"), F.col("doc_id"), F.col("size")], "size", "_before")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - epochs * F.col("source_size")
    # A document on the border is taken if more than half of it fits.
    copies = epochs + F.when(F.col("_before") + F.col("size") / 2 < rest, 1).otherwise(0)
    return (ordered.withColumn("copies", copies.cast("int"))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
