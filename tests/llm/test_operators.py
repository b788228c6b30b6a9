"""Operators against plain computations on small rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tagtrail.llm import lm_scoring
from tagtrail.llm.attention import CONTEXT, SCORED, Attention, windows
from tagtrail.llm.components import components
from tagtrail.llm.licences import TEXTS, known_licences, scan_licences
from tagtrail.llm.lm_scoring import score_texts
from tagtrail.llm.merkle import _phrases, changed_branches, fingerprint, fingerprint_edits, likeness
from tagtrail.llm.mixing import mix_sources
from tagtrail.llm.near_copies import link_near_copies
from tagtrail.llm.pieces import PieceModel, decode_pieces, encode_pieces
from tagtrail.llm.sharding import shard_documents
from tagtrail.llm.toxicity import INSULTS, INSULT_WEIGHT, Lexicon, learn_stems, text_score
from tagtrail.llm.url_filter import judge_urls
from tagtrail.llm.vector_search import top_k

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_url_rules_match_a_plain_scan(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/a", "allow"), ("net/", "block")]
    urls = ["http://www.Example.com/en/ab?x", "http://example.com/en/", "https://b.example.com/enx", "ftp://a.net",
            "http://a.net/#t", "no url", None, "", "http:///x", "http://com/", "http://xcom/"]
    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        for mark in "?#":
            rest = rest.split(mark)[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(r), r, v) for r, v in rules for h, s, p in [r.partition("/")]
                if (host == h or host.endswith("." + h)) and path.startswith(s + p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    pages = spark.createDataFrame(list(enumerate(urls)) + [(1, urls[1])], "page_id long, url string")
    got = judge_urls(pages, spark.createDataFrame(rules, "rule string, verdict string")).collect()
    want = [(i, *judge(u)) for i, u in enumerate(urls)] + [(1, *judge(urls[1]))]
    assert Counter(map(tuple, got)) == Counter(want)


def test_mix_comes_near_its_targets(corpus):
    docs = corpus()
    rows = mix_sources(docs).collect()
    sizes = {r.doc_id: len((r.text or "").split()) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    longest = max(sizes.values())
    groups = defaultdict(list)
    for r in rows:
        assert r.taken <= 2 * r["size"]
        groups[r.source].append(r)
    for group in groups.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= longest
    assert sum(g[0].target for g in groups.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert Counter(rows) == Counter(mix_sources(docs.repartition(5)).collect())


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(400, 8)).round(2)
    vectors[100:160] = vectors[100]  # many equal vectors, so many ties
    vectors[333, 2] = 10.0 ** 9
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (420, [None] * 8), (440, [float("nan")] * 8)]
    got = defaultdict(list)
    for r in top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(64 * vectors).astype(np.int64)
    for q in range(0, 400, 20):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:20]
        assert got[q] == [(i, -s) for s, i in best]
    assert len(got) == 20


def test_shards_are_even_and_keep_copies_together(corpus):
    rows = shard_documents(corpus(["same text"] * 30), shards=5).collect()
    by_shard, by_text = defaultdict(list), defaultdict(set)
    for r in rows:
        by_shard[r.shard].append(r.slot)
        by_text[r.text_crc32, r["size"]].add(r.shard)
    assert len(rows) == 96 and {len(s) for s in by_shard.values()} == {19, 20}
    assert all(sorted(s) == list(range(len(s))) for s in by_shard.values())
    assert sum(len(s) > 1 for s in by_text.values()) == 1  # only the group that no shard can hold


def test_no_copies_are_split_while_a_shard_can_hold_them(spark):
    # Groups as large as half a shard leave little choice.
    sizes = [50, 50, 50, 49, 40, 30, 30, 20, 13, 13, 13, 7, 5, 5, 3, 2, 2]
    texts = [f"text {i}" for i, n in enumerate(sizes) for _ in range(n)] + [None, ""] + [f"single {i}" for i in range(16)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_documents(docs, shards=4).collect()
    sizes_of = Counter(r.shard for r in rows)
    assert max(sizes_of.values()) - min(sizes_of.values()) <= 1 and len(rows) == len(texts)
    split = Counter(c for c, _ in {(r.text_crc32, r.shard) for r in rows})
    assert sum(n > 1 for n in split.values()) == 0
    assert shard_documents(docs.limit(0)).count() == 0


def test_licences_in_any_spelling(spark):
    mit = (TEXTS / "MIT.txt").read_text()
    texts = [mit.upper().replace("<year>", "2020").replace(",", " ;"), "All mine.\nreleased under the MIT licence!", "", None]
    rows = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known_licences(spark))
    assert {r.doc_id: (r.licence, r.notices) for r in rows.collect()} == {
        0: ("MIT", []), 1: (None, ["MIT"]), 2: (None, []), 3: (None, [])}


def test_licences_at_any_line_length(spark):
    rows = []
    for path in sorted(TEXTS.glob("*.txt")):
        paragraphs = re.split(r"\n\s*\n", path.read_text())
        for width in (40, 60, 72, 80, 100, 10**6):
            text = "\n\n".join(textwrap.fill(" ".join(p.split()), width, break_long_words=False, break_on_hyphens=False)
                               for p in paragraphs)
            rows.append((f"{path.stem} {width}", text))
    mit = (TEXTS / "MIT.txt").read_text()
    for names in (60, 5000):  # holders made up for the test
        holders = ",\n".join(f"Holder Number{i}" for i in range(names))
        rows.append((f"MIT {names}", mit.replace("<copyright holders>", holders)))
    rows.append(("None changed", mit.replace("<copyright holders>", "Ann\nNot for use at sea.")))
    got = scan_licences(spark.createDataFrame(rows, "doc_id string, text string"), known_licences(spark)).collect()
    assert [(r.doc_id, r.licence) for r in got if str(r.licence) != r.doc_id.split()[0]] == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (1, 0)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_near_copies_equal_brute_force(spark, corpus):
    base = " ".join(f"v{i}" for i in range(80))
    docs = corpus([base, base + " end", "start " + base, base.replace("v40", "other"), base.upper()])
    sets = {}
    for r in docs.collect():
        words = (r.text or "").lower().split()
        sets[r.doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = {a: sum(a != b and bool(x) and len(x & y) >= 0.8 * len(x | y) for b, y in sets.items()) for a, x in sets.items()}
    got = {r.doc_id: r for r in link_near_copies(docs).collect()}
    assert {i: r.links for i, r in got.items()} == links
    assert {got[i].class_id for i in range(66, 71)} == {66} and got[64].class_id == 0
    assert link_near_copies(docs.limit(0)).count() == 0


def test_fingerprints_of_edited_texts(corpus):
    docs = corpus()
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    rows = fingerprint_edits(docs.repartition(4)).orderBy("doc_id").collect()
    for text, following, r in zip(texts, texts[1:] + texts[:1], rows, strict=True):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.fingerprint, r.edited_fingerprint) == (fingerprint(text), fingerprint(edited))
        assert r.near_next == likeness(fingerprint(text), fingerprint(following))
    assert changed_branches(fingerprint("a b\nc\n\nd"), fingerprint("a b\nx\n\nd")) == ([(0, 1)], [(0, 1)])


def test_fingerprints_realign_after_an_insertion():
    words = [f"w{i * i % 977}" for i in range(600)]
    line = fingerprint(" ".join(words))
    for place in (0, 300, 599):
        assert likeness(line, fingerprint(" ".join(words[:place] + ["new"] + words[place:]))) > 0.9
    unspaced = "".join(chr(0x4E00 + i * i % 977) for i in range(600))
    assert likeness(fingerprint(unspaced), fingerprint("新" + unspaced)) > 0.9
    lines = ["one", "two", "", "three", "three", "four"]
    assert changed_branches(fingerprint("\n".join(lines)), fingerprint("\n".join(["new", *lines]))) == ([], [(0, 0)])
    for odd in ("", " ", "\n\n", " \u3000 a  ", "x" * 1000, "梦🙂 é\tb "):
        assert "".join(_phrases(odd)) == odd


def test_toxic_clauses():
    stems = Lexicon(dict.fromkeys(INSULTS, INSULT_WEIGHT))
    aimed, plain = text_score("You are an idiot.", stems), text_score("He took an idiot's advice", stems)
    assert aimed > 0.5 > text_score("You are not an idiot.", stems)
    assert aimed > text_score("She said you are an idiot.", stems) and plain > 0
    assert text_score("I will hurt you", stems) > text_score("my feet hurt", stems) == text_score(None, stems) == 0


def test_labels_that_confirm_an_insult_never_weaken_it(spark):
    # Texts and labels are made up for the test.
    texts = ["what an idiot, I will strangle you"] * 5 + ["a fine day"] * 15 + ["stupid weather"] * 9
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 5).cast("int").alias("toxic"))
    stems = learn_stems(docs, labels, F.lit(True))
    assert stems["idiot"] > INSULT_WEIGHT == stems["moron"] > stems["stupid"]
    assert text_score("You are an idiot.", Lexicon(stems)) > 0.5 < text_score("I will strangle you", Lexicon(stems))


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no piece model")
def test_pieces_are_the_best_and_decode_exactly(spark, corpus):
    model = PieceModel(MODEL)
    def best(word):  # every segmentation of a short word
        table = [(0.0, [])]
        for end in range(1, len(word) + 1):
            table.append(max((table[i][0] + model.pieces[word[i:end]][0], table[i][1] + [model.pieces[word[i:end]][1]])
                             for i in range(end) if word[i:end] in model.pieces))
        return table[-1][0]
    score = {i: s for s, i in model.pieces.values()}
    for word, ids in model.encode_words({"other", "others", "otter", "a", "thermal"}).items():
        assert sum(score[i] for i in ids) == best("▁" + word)
    own, words = SentencePieceProcessor(model_file=MODEL), "the quick brown foxes were jumping over seven lazy dogs".split()
    assert sum(map(len, model.encode_words(set(words)).values())) <= sum(map(len, own.encode(words)))
    docs = corpus(["  two  blanks ", "▁ mark ▁▁x", "naïve 梦🙂\n\ttab", "\u0000"])
    coded = docs.withColumn("c", encode_pieces(F.col("text"), MODEL))
    for r in coded.select("text", "c.*", decode_pieces(F.col("c.pieces"), MODEL).alias("again")).collect():
        assert r.again == r.text and r.exact


def test_attention_is_causal_and_its_gradient_right():
    lengths = np.array([1, 100, 33])
    ids = np.arange(lengths.sum()) % 20
    inputs, targets = windows(ids, lengths, 20)
    assert sorted(targets[targets >= 0]) == list(range(lengths.sum()))
    assert (inputs[targets[:, 0] == 0][:, :CONTEXT + 1] == 20).all()
    model = Attention(21, 4)
    changed = inputs.copy()
    changed[:, CONTEXT + 10:] = 0
    assert np.allclose(model.forward(inputs)[0][:, :10], model.forward(changed)[0][:, :10], atol=1e-5)
    classes, odds = np.maximum(targets, 0) % 4, np.ones((*targets.shape, 4), np.float32)
    losses = [model.learn(inputs, odds, classes, (targets >= 0).astype(np.float32), 0.02) for _ in range(60)]
    assert losses[-1] < 0.7 * losses[0] and targets.shape[1] == SCORED


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no piece model")
def test_word_scores_equal_plain_counts(corpus):
    docs = corpus()
    held = F.col("doc_id") % 10 == 0
    cut = {r.doc_id: (r.text or "").split() + [None] for r in docs.collect()}
    counts = Counter(w for i, words in cut.items() if i % 10 for w in words)
    total = sum(counts.values())
    for r in score_texts(docs, held, MODEL, sample_texts=20, steps=20).collect():
        words = cut[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no piece model")
def test_scores_without_training_rows(corpus):
    docs = corpus()
    assert score_texts(docs.limit(0), F.lit(False), MODEL).count() == 0
    rows = score_texts(docs, F.lit(True), MODEL).collect()
    assert len(rows) == docs.count() and {(r.n_known, r.train_tokens) for r in rows} == {(0, 0)}
    assert all(r.base_score == 0 and math.isfinite(r.score) and r.score < 0 for r in rows)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no piece model")
def test_scores_count_rare_words_too(corpus, monkeypatch):
    docs = corpus()
    def scores():
        rows = score_texts(docs, F.col("doc_id") % 10 == 0, MODEL, sample_texts=20, steps=20).collect()
        return {r.doc_id: r.score for r in rows}
    every_task_knows_all = scores()
    monkeypatch.setattr(lm_scoring, "KNOWN_WORDS", 5)
    assert scores() == pytest.approx(every_task_knows_all)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no piece model")
def test_attention_learns_from_all_texts(corpus, monkeypatch):
    docs, seen, learn = corpus(), [], lm_scoring.train_attention
    def watched(training, model):
        before = model.attention.w["embed"].copy()
        count = learn(training, model)
        seen.append((model, count, (model.attention.w["embed"] != before).any(1)))
        return count
    monkeypatch.setattr(lm_scoring, "train_attention", watched)
    score_texts(docs, F.lit(False), MODEL, sample_texts=1, steps=1)
    (model, count, moved), = seen
    coded = lm_scoring.Coded([r.text for r in docs.collect()], lm_scoring.Subwords(MODEL))
    inputs = model.windows_of(coded)[0]
    assert count == len(inputs)
    assert moved[np.setdiff1d(inputs, [0])].all()  # 0 is the end of a text, which nothing follows


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no piece model")
def test_texts_kept_as_slots_give_the_same_windows():
    subwords = lm_scoring.Subwords(MODEL)
    coded = lm_scoring.Coded(["some longer words, some again", None, "words"], subwords)
    model = lm_scoring.Model(MODEL, np.bincount(coded.ids[coded.at], minlength=subwords.size).astype(float),
                             np.ones((lm_scoring.SLOTS + 1, lm_scoring.SLOTS)), np.ones(lm_scoring.SLOTS))
    slots, before, _ = model.word_scores(coded.ids, coded.lengths)
    want = *windows(slots[coded.at], coded.spans, lm_scoring.SLOTS), slots[coded.at], before[coded.at]
    got = lm_scoring.windows_in(model.slots_in(coded))
    assert all(np.array_equal(a, b) for a, b in zip(got, want, strict=True))


@pytest.mark.skipif(not os.path.exists(MODEL), reason="no piece model")
def test_cut_texts_keep_every_word(corpus):
    docs = corpus()
    counts = lm_scoring.with_pieces(lm_scoring.count_words(docs), MODEL)
    known = lm_scoring.KnownWords(counts.orderBy(F.desc("count"), "word").limit(5).collect())
    rows = docs.select(F.col("doc_id").alias("row"), "text", F.lit(False).alias("learnt"), F.lit(0).cast("bigint").alias("mark"))
    cut = lm_scoring.cut_texts(rows, lm_scoring.count_subwords(counts, MODEL), known)
    texts, names, rare_words = {r.doc_id: r.text for r in docs.collect()}, list(known.pieces), 0
    for r in cut.collect():
        frequent, rare = iter(np.frombuffer(r.words, np.uint16)), iter(r.rare)
        words = [names[next(frequent)] if is_known else bytes(next(rare)) for is_known in r.is_known]
        assert words == lm_scoring.words_of(texts.pop(r.row))
        assert len(r.chances) == 4 * len(r.rare) and next(frequent, None) is next(rare, None) is None
        rare_words += len(r.rare)
    assert not texts and rare_words
