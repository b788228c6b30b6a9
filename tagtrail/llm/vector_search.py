"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors are whole numbers; every dimension is a term with a weight.  Similar
vectors are stored side by side and cut into blocks, which keep the largest and
smallest weight of each dimension.  The sum of a query's largest possible term
products bounds every score in a block.  Blocks are scored in order of that
bound, and a query stops at the first one whose bound lies below its k-th
score.  The first bar comes from the query's own block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.session import materialize

BLOCK_ROWS = 128
CHUNK_ROWS = 1024
PIVOTS = 64
LANES = 64
_LARGEST = float(1 << 63)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and floor(scale * component) of every usable vector.

    Left out are null vectors and those with a null or non-finite component or
    one beyond 64 bits after scaling.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < _LARGEST, F.lit(False)))
    return vectors.where(F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("terms"))


def _matrix(rows: pd.Series | list, dims: int) -> np.ndarray:
    """Rows of any length as one float matrix; missing dimensions weigh 0."""
    out = np.zeros((len(rows), dims))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """Each row's k-th largest score, minus infinity when there are fewer."""
    if scores.shape[1] < k:
        return np.full(len(scores), -np.inf)
    return -np.partition(-scores, k - 1, axis=1)[:, k - 1]


def _exact(matrix: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers: floats while they are exact, else int64, cut off at 64 bits."""
    rough = matrix @ other.T
    if np.abs(matrix).max(initial=0) * np.abs(other).max(initial=0) * matrix.shape[1] < 2 ** 53:
        return rough
    limits = np.iinfo(np.int64)
    whole = matrix.astype(np.int64) @ other.astype(np.int64).T
    return np.where(rough >= _LARGEST, limits.max, np.where(rough < -_LARGEST, limits.min, whole))


def build_index(rows: DataFrame, dims: int, k: int) -> DataFrame:
    """Chunks of similar vectors: forward index, block bounds and queries.

    ``rows`` holds vec_id, terms and asks, whether it is a query.  Rows are ordered by their nearest of a
    few pivots (a sample that only decides the order).  A query's first bar is
    its k-th score within its own chunk.
    """
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("terms").collect()
    pivots = _matrix([r.terms for r in picked], dims)

    @F.pandas_udf("struct<pivot: int, near: double>")
    def place(terms: pd.Series) -> pd.DataFrame:
        scores = _matrix(terms, dims) @ pivots.T
        return pd.DataFrame({"pivot": scores.argmax(1).astype("int32"), "near": scores.max(1)})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK_ROWS):
                part = batch.iloc[start:start + CHUNK_ROWS]
                ids, matrix = part["vec_id"].to_numpy(np.int64), _matrix(part["terms"], dims)
                asks = np.flatnonzero(part["asks"])
                scores = _exact(matrix[asks], matrix).astype(float)
                firsts = range(0, len(ids), BLOCK_ROWS)
                yield pd.DataFrame({
                    "ids": [ids.tobytes()], "terms": [matrix.astype(np.int64).tobytes()],
                    "highs": [np.array([matrix[i:i + BLOCK_ROWS].max(0) for i in firsts]).tobytes()],
                    "lows": [np.array([matrix[i:i + BLOCK_ROWS].min(0) for i in firsts]).tobytes()],
                    "query_ids": [ids[asks].tobytes()], "queries": [matrix[asks].astype(np.int64).tobytes()],
                    "bars": [_kth(scores, k).tobytes()]})

    return materialize(
        rows.withColumn("at", place("terms"))
        .repartitionByRange("at.pivot", "at.near", "vec_id").sortWithinPartitions("at.pivot", "at.near", "vec_id")
        .select("vec_id", "terms", "asks")
        .mapInPandas(cut, "ids binary, terms binary, highs binary, lows binary, query_ids binary, queries binary, "
                          "bars binary"))


def _search(dims: int, k: int):
    """Scores of one chunk of queries in one chunk of documents, per joined row."""
    def matrix(raw: bytes, kind=np.int64) -> np.ndarray:
        return np.frombuffer(raw, kind).reshape(-1, dims).astype(float)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                query_ids, queries = np.frombuffer(row.query_ids, np.int64), matrix(row.queries)
                bars = np.frombuffer(row.bars).copy()
                ids, terms = np.frombuffer(row.ids, np.int64), matrix(row.terms)
                highs, lows = matrix(row.highs, float), matrix(row.lows, float)
                # The largest sum of term products that a block allows, and what rounding may have taken off it.
                bounds = np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T
                bounds += 1e-12 * np.abs(queries) @ np.maximum(np.abs(highs), np.abs(lows)).T
                best = np.full((len(queries), k), -np.inf)
                found = []
                for block in np.argsort(-bounds.max(0), kind="stable"):
                    asks = np.flatnonzero(bounds[:, block] >= bars)
                    if not len(asks):
                        continue
                    rows = slice(block * BLOCK_ROWS, (block + 1) * BLOCK_ROWS)
                    exact = _exact(queries[asks], terms[rows])
                    scores = exact.astype(float)
                    best[asks] = -np.sort(-np.hstack([best[asks], scores]), axis=1)[:, :k]
                    bars[asks] = np.maximum(bars[asks], best[asks, k - 1])
                    q, d = np.nonzero(scores >= bars[asks][:, None])
                    found.append((asks[q], ids[rows][d], exact[q, d].astype(np.int64)))
                if found:
                    q, d, s = map(np.concatenate, zip(*found))
                    last = s >= bars[q]
                    yield pd.DataFrame({"first_id": query_ids[q[last]], "vec_id": d[last], "score": s[last]})
    return run


def top_k(vectors: DataFrame, k: int = 20, scale: int = 64, query_every: int = 20) -> DataFrame:
    """The k highest scores of every query: query_id, rank, vec_id and score.

    ``vectors`` holds vec_id and embedding.  Queries are the vectors whose id
    is divisible by ``query_every``; candidates are all rows but the query's
    own.  Ties go to the smaller vec_id.  See ``whole_vectors`` for rows that
    take no part; vectors of unequal length count missing dimensions as 0.
    """
    rows = materialize(whole_vectors(vectors.where(F.col("vec_id").isNotNull()), scale))
    dims = max(1, rows.agg(F.max(F.size("terms"))).first()[0] or 0)
    # Of equal vectors only the k + 1 smallest ids can be among a query's results,
    # and equal queries have the same results but for themselves.  So the first
    # of equal vectors asks for all of them, for one result more than wanted.
    copies = Window.partitionBy("terms").orderBy("vec_id")
    candidates = rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1)
    queries = rows.where(F.col("vec_id") % query_every == 0)
    asked = queries.select("terms", F.lit(True).alias("_asked")).distinct()
    candidates = materialize(candidates.join(asked, "terms", "left").select(
        "vec_id", "terms", ((F.col("_copy") == 1) & F.coalesce("_asked", F.lit(False))).alias("asks")))
    index = build_index(candidates, dims, k + 1)
    # Queries visit every lane of chunks: each pair of chunks meets once.
    lanes = F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))).alias("lane")
    asks = index.where(F.length("query_ids") > 0).select("query_ids", "queries", "bars", lanes)
    chunks = index.select("ids", "terms", "highs", "lows", F.pmod(F.xxhash64("ids"), F.lit(LANES)).cast("int").alias("lane"))
    scores = asks.join(chunks, "lane").drop("lane").mapInPandas(
        _search(dims, k + 1), "first_id bigint, vec_id bigint, score bigint")
    ranked = Window.partitionBy("first_id").orderBy(F.desc("score"), "vec_id")
    best = (scores.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k + 1)
            .groupBy("first_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("best")))
    firsts = candidates.where("asks").select("terms", F.col("vec_id").alias("first_id"))
    others = F.filter("best", lambda found: found["vec_id"] != F.col("query_id"))
    return (queries.join(firsts, "terms").select(F.col("vec_id").alias("query_id"), "first_id").join(best, "first_id")
            .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("_before", "_found"))
            .select("query_id", (F.col("_before") + 1).alias("rank"), "_found.vec_id", "_found.score"))
