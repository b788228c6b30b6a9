"""Ranked word search through compressed grids of words and documents.

Documents are indexed in blocks.  A block is a grid with a row per word and a
column per document, whose cells hold the word's impact on the document's score.
A quadtree keeps the filled cells only: each node has a mask of its four
quarters and the largest impact below it (a K2-treap).  A query follows the rows
of its words down the tree together, over ranges of documents, most promising
ranges first, and leaves out every range whose largest impacts cannot reach the
best documents found so far.  Many queries go down a tree at once, since they
share most of their words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.llm.folding import fold
from tagtrail.session import materialize

#: Words per block, which bounds the memory of a task; a longer document is a block of its own.
BLOCK_WORDS = 500_000
#: Document ranges that are opened at once for a query.
WAVE = 16
#: Words times document ranges of a block that are looked at before any range is opened.
TABLE_CELLS = 2**23
#: Words of the queries that go down a tree together.
GROUP_WORDS = 4096
#: Words of queries that are searched in one pass over the index.
PASS_WORDS = 200_000
#: A document's length counts for 90 percent of its size against the mean.
LENGTH_PERCENT = 90

_BITS = np.array([bin(mask).count("1") for mask in range(16)], np.int8)
#: Filled quarters of a mask before each quarter, and -1 for an empty one.
_NTH = np.array([[_BITS[mask & ((1 << q) - 1)] if mask >> q & 1 else -1 for q in range(4)] for mask in range(16)], np.int8)


def _spread(x: np.ndarray) -> np.ndarray:
    """Put a zero bit before every bit of numbers below 2**26."""
    for shift, mask in ((16, 0x3FF0000FFFF), (8, 0x300FF00FF00FF), (4, 0x30F0F0F0F0F0F), (2, 0x3333333333333), (1, 0x5555555555555)):
        x = (x | (x << shift)) & mask
    return x


class Treap:
    """A grid of impacts as a quadtree with the largest impact of every node.

    Nodes are numbered level by level from the root (0), so a node's children
    follow from the number of filled quarters before it.
    """

    def __init__(self, depth: int, masks: np.ndarray, tops: np.ndarray) -> None:
        self.depth = depth
        # Empty quarters lead to one more node without impact or children.
        self.masks = np.concatenate([masks, np.zeros(len(tops) + 1 - len(masks), np.uint8)])
        self.tops = np.append(tops, 0).astype(np.int32)
        self.children = 1 + np.cumsum(_BITS[self.masks], dtype=np.int32) - _BITS[self.masks]

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> Treap:
        """From filled cells, each given once."""
        depth = max(1, int(max(rows.max(), columns.max())).bit_length())
        codes = _spread(rows) << 1 | _spread(columns)
        order = np.argsort(codes)
        codes, masks, tops = codes[order], [], [impacts[order]]
        for _ in range(depth):
            first = np.flatnonzero(np.diff(codes >> 2, prepend=-1))
            masks.append(np.bitwise_or.reduceat(1 << (codes & 3), first).astype(np.uint8))
            tops.append(np.maximum.reduceat(tops[-1], first))
            codes = codes[first] >> 2
        return cls(depth, np.concatenate(masks[::-1]), np.concatenate(tops[::-1]))

    @classmethod
    def load(cls, depth: int, masks: np.ndarray, impacts: np.ndarray) -> Treap:
        """From the masks of all levels and the impacts of the filled cells, in the order of their nodes."""
        levels, tops = [masks[:1]], [impacts]
        while len(levels) < depth:
            done = sum(map(len, levels))
            levels.append(masks[done:done + int(_BITS[levels[-1]].sum())])
        for level in reversed(levels):
            filled = _BITS[level]
            tops.append(np.maximum.reduceat(tops[-1], np.cumsum(filled, dtype=np.int64) - filled))
        return cls(depth, masks, np.concatenate(tops[::-1]))

    def step(self, nodes: np.ndarray, row_bits: np.ndarray, column_bit: int) -> np.ndarray:
        """The child of each node in the given row half and column half."""
        nth = _NTH.ravel()[4 * self.masks[nodes].astype(np.int32) + 2 * row_bits + column_bit]
        return np.where(nth < 0, len(self.tops) - 1, self.children[nodes] + nth)

    def ranges(self, rows: np.ndarray, levels: int) -> np.ndarray:
        """The node of each row (down) and range of columns (across) after a number of levels from the root."""
        nodes, row, column = np.zeros(len(rows), np.int32), np.arange(len(rows)), np.zeros(len(rows), np.int64)
        for level in range(levels):
            at, half, nodes = self.open(nodes, rows[row] >> (self.depth - 1 - level) & 1)
            row, column = row[at], 2 * column[at] + half
        table = np.full((len(rows), int(column.max(initial=0)) + 1), len(self.tops) - 1, np.int32)
        table[row, column] = nodes
        return table

    def open(self, nodes: np.ndarray, row_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The filled children in the given row halves: places of their parents, column halves and nodes."""
        found = []
        for half in (0, 1):
            below = self.step(nodes, row_bits, half)
            at = np.flatnonzero(below < len(self.tops) - 1)
            found.append((at, np.full(len(at), half), below[at]))
        return tuple(map(np.concatenate, zip(*found)))


class Best:
    """The ``k`` best documents found so far for each of some queries; of equal scores the smaller id counts."""

    def __init__(self, queries: int, k: int) -> None:
        self.scores, self.ids = np.zeros((queries, k), np.int64), np.zeros((queries, k), np.int64)

    def missed_by(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether documents of at most these scores and at least these ids cannot be among the best."""
        last, last_id = self.scores[queries, -1], self.ids[queries, -1]
        return (scores <= 0) | (scores < last) | ((scores == last) & (ids >= last_id))

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched, k = np.unique(queries), self.scores.shape[1]
        queries = np.concatenate([np.repeat(touched, k), queries])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, queries))
        first = np.searchsorted(queries[order], touched)
        kept = order[first[:, None] + np.arange(k)]
        self.scores[touched], self.ids[touched] = scores[kept], ids[kept]


def _block(ids: list[int], words: list[np.ndarray], vocabulary: list[bytes], lengths: np.ndarray, scale: tuple[int, int]) -> dict:
    """One row of the index from the word numbers of some documents."""
    documents, all_words = scale
    order = np.argsort(ids, kind="stable")
    column = np.empty(len(ids), np.int64)
    column[order] = np.arange(len(ids))
    cells, times = np.unique(np.concatenate(words).astype(np.int64) << 32 | np.repeat(column, lengths), return_counts=True)
    rows, columns = cells >> 32, cells & 0xFFFFFFFF
    size = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths[order].astype(np.int64) * documents // all_words
    impacts = 1_000_000_000 * times // (1000 * times + 8 * size[columns])
    treap = Treap.build(rows, columns, impacts)
    return {"words": b" ".join(vocabulary).decode(), "holders": np.bincount(rows).astype(np.int32),
            "ids": np.array(ids, np.int64)[order].tobytes(), "depth": treap.depth,
            "masks": treap.masks[:np.flatnonzero(treap.masks)[-1] + 1].tobytes(),
            "impacts": treap.tops[-1 - len(cells):-1].tobytes()}


#: A block per row: its words in the order of their rows, the number of documents with each, and the grid
#: without the largest impacts, which follow from the cells.
INDEX = "words string, holders array<int>, ids binary, depth int, masks binary, impacts binary"


def index_documents(docs: DataFrame) -> tuple[DataFrame, int]:
    """A stored index of all rows of ``docs`` (doc_id, text), and their number.

    Rows without words or doc_id are left out.  Each task indexes the documents
    it reads, so no text is shuffled.
    """
    @F.pandas_udf("bigint")
    def length(texts: pd.Series) -> pd.Series:
        return pd.Series([len(fold(t).split()) for t in texts], dtype="int64")

    filled = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    scale = filled.select(length("text").alias("n")).where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def flush() -> pd.DataFrame:
            return pd.DataFrame([_block(ids, words, list(numbers), np.array([len(w) for w in words]), tuple(scale))])
        ids, words, numbers, held = [], [], defaultdict(count().__next__), 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = fold(text).split()
                if not found:
                    continue
                if held and held + len(found) > BLOCK_WORDS:
                    yield flush()
                    ids, words, numbers, held = [], [], defaultdict(count().__next__), 0
                ids.append(doc_id)
                words.append(np.array([numbers[w] for w in found], np.int32))
                held += len(found)
        if held:
            yield flush()

    return materialize(filled.mapInPandas(build, INDEX)), scale[0]


def search(index: DataFrame, documents: int, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of an index for every item (item_id, text).

    A word's weight falls with the number of documents that hold it; a
    document's score sums weight times impact over the item's distinct words.
    Rows with the same item_id are one item with the words of all.  Returns
    item_id, rank (from 1), doc_id and score; equal scores are ranked by doc_id.
    Items without words or without a document above 0 have no rows.
    """
    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({w.decode() for w in fold(t).split()}) for t in texts], dtype=object)

    wanted = materialize(items.select("item_id", F.explode(distinct_words("text")).alias("word")).distinct())
    holders = (index.select(F.explode(F.arrays_zip(F.split("words", " ").alias("words"), "holders")).alias("_w")).select("_w.*")
               .join(wanted.select(F.col("word").alias("words")).distinct(), "words", "left_semi")
               .groupBy(F.col("words").alias("word")).agg(F.sum("holders").alias("df")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * documents + 2) / (2 * F.col("df") + 1)))
    queries = materialize(wanted.join(holders, "word").groupBy("item_id").agg(
        F.collect_list("word").alias("words"), F.collect_list(weight).alias("weights")))
    passes = math.ceil((queries.agg(F.sum(F.size("words"))).first()[0] or 0) / PASS_WORDS)
    parts = [_search_pass(index, queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), k) for i in range(passes)]
    none = items.sparkSession.createDataFrame([], _result_type(items))
    found = reduce(DataFrame.unionByName, parts, none)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def _result_type(items: DataFrame) -> str:
    return f"item_id {items.schema['item_id'].dataType.simpleString()}, doc_id bigint, score bigint"


def _search_pass(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best documents of every task for a bounded number of query words."""
    asked = queries.collect()
    numbers = {w: i for i, w in enumerate(sorted({w for q in asked for w in q.words}))}
    # Of each query word: the query, the word's number and its weight.
    query = np.repeat(np.arange(len(asked)), [len(q.words) for q in asked])
    word = np.array([numbers[w] for q in asked for w in q.words], np.int64)
    weight = np.array([x for q in asked for x in q.weights], np.int64)
    ends = np.cumsum([len(q.words) for q in asked])
    groups = np.searchsorted(query, np.flatnonzero(np.diff(ends // GROUP_WORDS, prepend=0)))
    items = [q.item_id for q in asked]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(len(items), k)
        for batch in batches:
            for block in batch.itertuples(index=False):
                rows = np.full(len(numbers), -1)
                for row, w in enumerate(block.words.split(" ")):
                    if w in numbers:
                        rows[numbers[w]] = row
                treap = Treap.load(block.depth, np.frombuffer(block.masks, np.uint8), np.frombuffer(block.impacts, np.int32))
                search_block(treap, np.frombuffer(block.ids, np.int64), rows, np.split(np.stack([query, word, weight]), groups, 1), best)
        found, place = np.nonzero(best.scores)
        yield pd.DataFrame({"item_id": pd.Series([items[i] for i in found], dtype=object),
                            "doc_id": best.ids[found, place], "score": best.scores[found, place]})

    return index.drop("holders").mapInPandas(run, _result_type(queries))


def search_block(treap: Treap, ids: np.ndarray, rows: np.ndarray, groups: list[np.ndarray], best: Best) -> None:
    """Add the best documents of one block for some queries.

    ``ids`` are the columns' ids in ascending order and ``rows`` the row of each
    query word, -1 for a word that is not in the block.  A group has the query
    (ascending), the word and its weight for each word of its queries.
    """
    held = np.flatnonzero(rows >= 0)
    if not len(held):
        return
    # Above this level every node spans all documents.  Ranges of two documents
    # are small enough for their largest impacts to tell most of them apart.
    bits = max(1, int(len(ids) - 1).bit_length())
    start = treap.depth - bits + max(0, min(bits - 1, (TABLE_CELLS // len(held)).bit_length() - 1))
    nodes, place = treap.ranges(rows[held], start), np.cumsum(rows >= 0) - 1
    for query, word, weight in groups:
        here = rows[word] >= 0
        if here.any():
            _search_group(treap, ids, start, nodes, rows[held], query[here], place[word[here]], weight[here], best)


def _search_group(treap: Treap, ids: np.ndarray, start: int, nodes: np.ndarray, rows: np.ndarray,
                  query: np.ndarray, word: np.ndarray, weight: np.ndarray, best: Best) -> None:
    """Follow the words of some queries down from the ``nodes`` (words by ranges) of level ``start``.

    Scores are summed as doubles, which hold them exactly.
    """
    asked, first, lengths = np.unique(query, return_index=True, return_counts=True)
    words, column = np.unique(word, return_inverse=True)
    weights = np.zeros((len(asked), len(words)))
    weights[np.repeat(np.arange(len(asked)), lengths), column] = weight
    most = weights @ treap.tops[nodes[words]].astype(float)
    lowest = ids[np.minimum(np.arange(nodes.shape[1]) << (treap.depth - start), len(ids) - 1)]
    while True:
        most[best.missed_by(asked[:, None], most, lowest)] = 0
        if not most.any():
            return
        wave = min(WAVE, most.shape[1])
        column = np.argpartition(-most, wave - 1, axis=1)[:, :wave]
        i, at = np.nonzero(np.take_along_axis(most, column, 1))
        column = column[i, at]
        most[i, column] = 0
        # The words of every opened range, one after the other.
        owner = np.repeat(np.arange(len(i)), lengths[i])
        at = np.arange(len(owner)) + np.repeat(first[i] - np.cumsum(lengths[i]) + lengths[i], lengths[i])
        node, row, factor = nodes[word[at], column[owner]], rows[word[at]], weight[at]
        for level in range(start, treap.depth):
            at, half, node = treap.open(node, row >> (treap.depth - 1 - level) & 1)
            owner, row, factor = 2 * owner[at] + half, row[at], factor[at]
            i, column = np.repeat(i, 2), np.stack([2 * column, 2 * column + 1], 1).ravel()
            sums = np.bincount(owner, treap.tops[node] * factor, len(i)).astype(np.int64)
            low = ids[np.minimum(column << (treap.depth - 1 - level), len(ids) - 1)]
            alive = ~best.missed_by(asked[i], sums, low)
            kept = alive[owner]
            owner, node, row, factor = (np.cumsum(alive) - 1)[owner[kept]], node[kept], row[kept], factor[kept]
            i, column, sums = i[alive], column[alive], sums[alive]
        best.add(asked[i], sums, ids[column])
