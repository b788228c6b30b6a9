"""Choosing documents that resemble a target text collection.

Every document is a bag of hashed word n-grams.  The gain of a hash bucket says
how much more frequent it is in the target than in the source, and a document
weighs the mean gain of its n-grams.  With a random number added to each weight,
the highest sums are a sample drawn without replacement in proportion to the
likelihood ratio of target to source (importance resampling).
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.folding import fold
from tagtrail.operators.ordering import with_rank
from tagtrail.session import materialize


def spans_of(size: int) -> regex.Pattern:
    """Matches ``size`` whole words of a folded text, one blank apart."""
    return regex.compile(rb"(?<![^ ])[^ ]+(?: [^ ]+){%d}(?![^ ])" % (size - 1))


def ngram_hashes(line: bytes, patterns: Sequence[regex.Pattern]) -> np.ndarray:
    """CRC-32 of every n-gram of a folded text, repeats included.

    Overlapped matching finds an n-gram at every word, not only after the end of
    the one before.
    """
    return np.array([crc32(m[0]) for p in patterns for m in p.finditer(line, overlapped=True)], np.uint32)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, sizes: Sequence[int] = (1,), buckets: int = 10_000,
             min_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the long enough rows of ``docs`` (doc_id, text) to
    resemble ``target`` (text).

    Features are runs of ``sizes`` words, hashed to ``buckets``.  Returns, for
    every row of ``docs``, doc_id, n_features, weight (the floored mean gain of
    its features in thousandths, 0 without any), score (weight plus a random
    number that depends on seed and doc_id alone) and rank (from 1, the highest
    score first, then the smaller doc_id; null for rows that are not drawn).
    Documents of fewer than ``min_words`` words are never drawn.  Null texts
    count as empty, a null doc_id as an empty one.  Repeated rows are rows of
    their own.  Empty tables are fine: without source rows the result is empty,
    without target texts every gain compares with an even distribution.
    """
    patterns = [spans_of(size) for size in sizes]

    @F.pandas_udf("words bigint, buckets array<int>")
    def bag(texts: pd.Series) -> pd.DataFrame:
        lines = [fold(t) for t in texts]
        return pd.DataFrame({"words": [len(line.split()) for line in lines],
                             "buckets": [(ngram_hashes(line, patterns) % buckets).astype(np.int32) for line in lines]})

    bags = materialize(docs.select("doc_id", bag("text").alias("_bag")).select("doc_id", "_bag.*"))
    gains = _gains(bags, target.select(bag("text").alias("_bag")).select("_bag.*"), buckets)

    @F.pandas_udf("bigint")
    def mean_gain(found: pd.Series) -> pd.Series:
        return pd.Series([gains[b].sum() // len(b) if len(b) else 0 for b in found], dtype="int64")

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256),
                               1, 8), 16, 10).cast("bigint")
    # The largest of many numbers with this distribution falls on a row in proportion to exp(weight / 1000).
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2 ** 32)))
    scored = (bags.select("doc_id", F.size("buckets").cast("bigint").alias("n_features"), mean_gain("buckets").alias("weight"),
                          (F.col("words") >= min_words).alias("_fit"))
              .withColumn("score", F.col("weight") + noise))
    take = percent * bags.where(F.col("words") >= min_words).count() // 100
    order = [F.desc("_fit"), F.desc("score"), F.asc_nulls_last("doc_id")]
    return with_rank(scored, order, "_place").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("_place") <= take, F.col("_place")).alias("rank"))


def _gains(source: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Per bucket, how much more frequent it is in the target, as a logarithm in thousandths.

    Only this table of ``buckets`` numbers passes through the driver.
    """
    def counts(bags: DataFrame) -> np.ndarray:
        rows = bags.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().toPandas()
        return np.bincount(rows["bucket"], rows["count"], buckets)
    s, t = counts(source), counts(target)
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)
