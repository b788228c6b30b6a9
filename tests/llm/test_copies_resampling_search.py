"""Content sort, resampling and ranked search against plain computations on small rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagtrail.llm import ranked_search
from tagtrail.llm.content_sort import mark_copies
from tagtrail.llm.folding import fold
from tagtrail.llm.ranked_search import Treap, index_documents, search
from tagtrail.llm.resampling import resample


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
def test_copies_equal_a_plain_grouping(spark, corpus, keep, best):
    # Half of all rows are copies of one text, so its group lies in many partitions.
    docs = corpus(["Same TEXT é"] * 70 + ["same text É", "x" * 50_000 + "y", "X" * 50_000])
    ids = defaultdict(list)
    for r in docs.collect():
        ids[lowered(r.text)].append(r.doc_id)
    want = {(i, best(group), len(group), i == best(group), hashlib.sha256(text.encode()).hexdigest())
            for text, group in ids.items() for i in group}
    rows = mark_copies(docs.repartition(3), keep).collect()
    assert len(rows) == docs.count() and set(map(tuple, rows)) == want


def test_copies_with_odd_ids(spark):
    rows = [(None, "a"), (None, "a"), (3, "A"), (3, "a"), (None, "b"), (None, "B"), (1, None), (0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for keep in ("smallest", "largest"):
        got = mark_copies(docs, keep).collect()
        assert Counter(r.text_sha256 for r in got if r.kept) == Counter({r.text_sha256 for r in got})
        assert {r.keep_id for r in got if r.group_size == 4} == {3} and {r.group_size for r in got} == {4, 2}
    assert mark_copies(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        mark_copies(docs, "first")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def test_words_of_texts():
    for text in ["It's  9pm,\tÉté_ou-fin!\n", "", None, "\x00a\x7fb", "ÀB 梦🙂c"]:
        assert fold(text).decode().split() == plain_words(text)


@pytest.mark.parametrize("sizes", [(1,), (1, 2, 3)])
def test_resampling_equals_plain_formulas(spark, corpus, sizes):
    docs = corpus([" ".join(f"W{i % 9}" for i in range(40))] * 3)
    target = spark.createDataFrame([("w1 w2, w3 w4 w5",), (None,), ("w1 w250",)], "text string")

    def features(text):
        words = plain_words(text)
        return [crc32(" ".join(words[i:i + n]).encode()) % 500 for n in sizes for i in range(len(words) - n + 1)]

    texts = {r.doc_id: r.text for r in docs.collect()}
    s = Counter(f for t in texts.values() for f in features(t))
    t = Counter(f for r in target.collect() for f in features(r.text))
    S, T = s.total(), t.total()
    def gain(f):
        return math.floor(1000 * math.log((t[f] + 1) * (S + 500) / ((s[f] + 1) * (T + 500))))
    want = {}
    for i, text in texts.items():
        found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    long_enough = [i for i, text in texts.items() if len(plain_words(text)) >= 20]
    order = sorted(long_enough, key=lambda i: (-want[i][2], i))[:30 * len(long_enough) // 100]
    got = {r.doc_id: tuple(r)[1:] for r in resample(docs, target, 30, sizes, 500, seed=7).collect()}
    assert got == {i: (*w, order.index(i) + 1 if i in order else None) for i, w in want.items()}


def test_resampling_without_rows(spark, corpus):
    docs = corpus()
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).where(F.col("rank").isNotNull()).count() > 0


def test_treap_holds_every_cell():
    rng = np.random.default_rng(0)
    cells = np.unique(rng.integers(0, 5000, 900))
    rows, columns, impacts = cells // 100, cells % 100, rng.integers(1, 1000, len(cells))
    treap = Treap.build(rows, columns, impacts)
    nodes = np.zeros(len(cells), np.int64)
    for level in range(treap.depth):
        shift, parents = treap.depth - 1 - level, nodes
        nodes = np.where(columns >> shift & 1, treap.step(nodes, rows >> shift & 1, 1), treap.step(nodes, rows >> shift & 1, 0))
        assert (treap.tops[nodes] <= treap.tops[parents]).all()
    assert (treap.tops[nodes] == impacts).all() and treap.tops[0] == impacts.max()


@pytest.mark.parametrize("block_words, pass_words", [(10**6, 10**6), (150, 12)])
def test_search_equals_scoring_every_document(spark, corpus, monkeypatch, block_words, pass_words):
    monkeypatch.setattr(ranked_search, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(ranked_search, "PASS_WORDS", pass_words)
    monkeypatch.setattr(ranked_search, "WAVE", 4)
    docs = corpus(["W1 w2 w3"] * 40 + ["w5"])
    items = [(1, "w1, w2 W2 w17"), (2, "w5 w6 w7 w8 w9"), (3, "unseen"), (4, None), (5, ""), (6, "w30"), (6, "w31"), (None, "w1")]

    texts = {r.doc_id: Counter(plain_words(r.text)) for r in docs.collect()}
    texts = {i: c for i, c in texts.items() if c}
    N, L = len(texts), sum(c.total() for c in texts.values())
    df = Counter(w for c in texts.values() for w in c)
    queries = defaultdict(set)
    for i, text in items:
        queries[i] |= set(plain_words(text))
    want = set()
    for item, words in queries.items():
        def score(c):
            m = 10 + 90 * c.total() * N // L
            return sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                       for w in words if w in c)
        ranked = sorted((-score(c), i) for i, c in texts.items() if score(c) > 0)[:10]
        want |= {(item, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    index, documents = index_documents(docs.repartition(3))
    got = search(index, documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_queries_with_the_same_words_go_down_the_tree_together(monkeypatch):
    opened, open_ = [], Treap.open
    monkeypatch.setattr(Treap, "open", lambda *args: opened.append(1) or open_(*args))
    cells = np.unique(np.random.default_rng(0).integers(0, 6400, 2000))
    treap = Treap.build(cells // 64, cells % 64, cells % 7 + 1)
    times = []
    for queries in (1, 200):
        query, word = np.divmod(np.arange(20 * queries), 20)
        best = ranked_search.Best(queries, 3)
        ranked_search.search_block(treap, np.arange(64), np.arange(100), [np.stack([query, word, word + 1])], best)
        times.append(len(opened))
        opened.clear()
        scores = np.bincount(cells % 64, (cells % 7 + 1) * (cells // 64 + 1) * (cells // 64 < 20), 64)
        order = np.lexsort((np.arange(64), -scores))[:3]
        assert (best.ids == order).all() and (best.scores == scores[order]).all()
    assert times[0] == times[1]


def test_search_in_empty_tables(spark, corpus):
    docs = corpus()
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert search(*index_documents(docs.limit(0)), items).count() == 0
    assert search(*index_documents(docs), items.limit(0)).count() == 0
