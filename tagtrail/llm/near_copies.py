"""Near copies of documents by a chosen-path similarity join.

A text is the set of its five-word shingles.  In each run, every set follows a
path of sampled tokens: the smallest of its shingles under a hash that depends
on the path so far.  Similar sets share most shingles and so, often, the whole
path; sets that end in the same bucket are compared in full.  Runs are repeated
until a pair at the threshold is found with the wanted chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.components import components
from tagtrail.session import materialize

SHINGLE_WORDS = 5
PATH_LENGTH = 3
#: Sets compared at once; larger buckets are compared block by block.
BLOCK = 256
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD
    return (x ^ (x >> np.uint64(29))) * _ODD


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of the shingles of a text, in any case; a text of fewer
    words is one shingle, and one without words has none."""
    words = np.array([crc32(w) for w in (text or "").lower().encode().split()], np.uint64)
    n = min(len(words), SHINGLE_WORDS)
    if not n:
        return words
    rolled = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        rolled = rolled * _ODD + words[i:len(words) - n + 1 + i] + np.uint64(1)
    return np.unique(_mix(rolled))


def buckets(tokens: np.ndarray, runs: int) -> np.ndarray:
    """Where the path of a set ends in each run."""
    path = _mix(np.arange(1, runs + 1, dtype=np.uint64))
    for _ in range(PATH_LENGTH):
        chosen = _mix(tokens[None] ^ path[:, None]).argmin(1)
        path = _mix(path ^ tokens[chosen])
    return path.view(np.int64)


def _common(blocks: list[np.ndarray]) -> np.ndarray:
    """Numbers of shared tokens between all sets of a bucket."""
    if len(blocks) == 2:
        both = len(np.intersect1d(*blocks, assume_unique=True))
        return np.array([[len(blocks[0]), both], [both, len(blocks[1])]], float)
    owner = np.repeat(np.arange(len(blocks)), [len(b) for b in blocks])
    _, token, held = np.unique(np.concatenate(blocks), return_inverse=True, return_counts=True)
    shared = held > 1
    column = np.cumsum(shared) - 1
    keep = shared[token]
    owner, column = owner[keep], column[token[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(blocks), len(blocks)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(blocks), 4096), np.float32)
        has[owner[part], column[part] - start] = 1
        out += has @ has.T
    return out.astype(float)


def _compare(group: pd.DataFrame, threshold: float) -> pd.DataFrame | None:
    """Links of one bucket (or two blocks of it) that no earlier run has found."""
    run, paths = group["run"].iat[0], np.array(group["paths"].tolist())
    new = np.ones((len(group), len(group)), bool)
    for earlier in range(run):
        new &= paths[:, earlier][:, None] != paths[:, earlier][None]
    np.fill_diagonal(new, False)
    if group["left"].iat[0] != group["right"].iat[0]:
        block = group["block"].to_numpy()
        new &= block[:, None] != block[None]
    if not new.any():
        return None
    sets = [np.frombuffer(t, np.uint32) for t in group["tokens"]]
    sizes = np.array([len(s) for s in sets], float)
    common = _common(sets)
    near = new & (common >= threshold * (sizes[:, None] + sizes[None] - common))
    linked = near.any(1)
    if not linked.any():
        return None
    ids = group["text_id"].to_numpy()
    # One link to the smallest neighbour and one to the first keep all joined:
    # every class of this bucket hangs together through its spanning links.
    root = np.arange(len(ids))
    while True:
        lower = np.minimum(root, np.where(near, root[None], len(ids)).min(1))
        if (lower == root).all():
            break
        root = lower
    return pd.DataFrame({"a": ids, "b": ids[root], "links": near @ group["copies"].to_numpy()})[linked]


def link_near_copies(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Class and number of links of every row of ``docs`` (doc_id, text).

    Two documents are linked when the Jaccard similarity of their shingle sets
    is at least ``threshold``; classes are the connected documents.  Returns
    doc_id, class_id (the smallest doc_id of the class) and links (the number
    of linked documents, equal texts included).  A linked pair is found with a
    chance of at least ``recall``.  Texts without words are in no class but
    their own, with class_id equal to doc_id.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** PATH_LENGTH))

    @F.pandas_udf("array<bigint>")
    def paths_of(texts: pd.Series) -> pd.Series:
        sets = (shingles(t) for t in texts)
        return pd.Series([buckets(s, runs) if len(s) else None for s in sets], dtype=object)

    @F.pandas_udf("binary")
    def tokens_of(texts: pd.Series) -> pd.Series:
        # 32 bits are enough within a bucket.
        return pd.Series([np.unique(shingles(t).astype(np.uint32)).tobytes() for t in texts])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, rest = ["run", "bucket", "left", "right"], None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            changes = np.flatnonzero((batch[keys] != batch[keys].shift()).any(axis=1).to_numpy())
            found = [_compare(batch.iloc[i:j], threshold) for i, j in zip(changes, changes[1:])]
            rest = batch.iloc[changes[-1]:] if len(changes) else None
            if found := [f for f in found if f is not None]:
                yield pd.concat(found)
        if rest is not None and (last := _compare(rest, threshold)) is not None:
            yield last

    text_id = F.xxhash64("text")
    rows = materialize(docs.select("doc_id", text_id.alias("text_id"), paths_of("text").alias("paths")))
    texts = materialize(rows.where(F.col("paths").isNotNull()).groupBy("text_id").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("paths").alias("paths")))

    placed = texts.select("text_id", "first_id", F.posexplode("paths").alias("run", "bucket"))
    full = materialize(placed.groupBy("run", "bucket").agg(F.count("*").alias("held")).where("held > 1"))
    # A text with its paths, once for every bucket that it shares.
    shared = materialize(placed.join(full, ["run", "bucket"]))
    # One document per text, found by its id too, so that equal texts spread.  A
    # merge join at any size, as the texts in question grow with the corpus.
    busy = shared.select(F.col("text_id").alias("_busy"), "first_id").distinct().hint("merge")
    sets = (docs.select("doc_id", "text", text_id.alias("text_id"))
            .join(busy, (F.col("text_id") == F.col("_busy")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
            .select("text_id", tokens_of("text").alias("tokens")).groupBy("text_id").agg(F.first("tokens").alias("tokens")))
    blocks = F.ceil(F.col("held") / BLOCK).cast("int")
    pairs = (shared.withColumn("block", F.pmod(F.xxhash64("text_id", "run"), blocks).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .select("text_id", "run", "bucket", "block", F.least("block", "_other").alias("left"),
                     F.greatest("block", "_other").alias("right")))
    known = sets.join(texts.select("text_id", "copies", "paths"), "text_id")
    links = materialize(
        pairs.join(known, "text_id").repartition("run", "bucket", "left", "right")
        .sortWithinPartitions("run", "bucket", "left", "right")
        .mapInPandas(compare, "a bigint, b bigint, links bigint"))

    classes = components(links).select(F.col("node").alias("text_id"), "component")
    counts = links.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))
    joined = (texts.select("text_id", "copies", "first_id").join(classes, "text_id", "left").join(counts, "text_id", "left")
              .select("text_id", "first_id", F.coalesce("component", "text_id").alias("component"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    joined = materialize(joined)
    names = joined.groupBy("component").agg(F.min("first_id").alias("class_id"))
    named = materialize(joined.join(materialize(names), "component").select("text_id", "class_id", "links"))
    return (rows.join(named, "text_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).cast("bigint").alias("links")))
