"""Scoring texts with a language model and with word counts.

Words are counted over all training documents.  From these counts come the
plain word score and the odds of each subword after the one before it in its
word.  A self-attention model then shifts these odds by what the text has said
so far (see ``attention``).  The model's chance of a word mixes this spelling
with the word's own share of all words.  Counts, subword classes and attention
weights all come from every training document; a few texts only give the
attention weights a common start.
"""

from __future__ import annotations

import copy
import os
from array import array
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tagtrail.llm.attention import BLOCK, Attention, windows
from tagtrail.session import materialize

#: Subwords with a row of their own in the table of odds; all others share one.
SLOTS = 2048
CLASSES = 32
#: Frequent words whose counts every task knows; a join finds those of all others. Their numbers fit two bytes.
KNOWN_WORDS = 1 << 16
#: The end of a text is counted and scored as a word. No word holds white space.
END = b"\n"
_SMOOTH = 5.0
#: Chance that the model takes a word whole from those seen in training.
WHOLE = 0.3
#: Texts that a task turns into arrays at a time, and windows in a training step.
_TEXTS, _STEP = 500, 96
#: Words whose subwords a task keeps at hand.
_WORDS_KEPT = 1 << 16
#: Marks the first subword of a word in a coded text.
_FIRST = 1 << 15
#: Learning rate after the common start.
_RATE = 0.001
#: Sums over tasks are whole numbers of this unit, so their order changes nothing.
_UNIT = 2.0 ** -20


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end."""
    words = (text or "").encode().lower().split()
    words.append(END)
    return words


def count_words(texts: DataFrame) -> DataFrame:
    """word binary and count over the column ``text``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(chain.from_iterable(map(words_of, batch["text"])))
            yield pd.DataFrame({"word": list(seen), "count": list(seen.values())})
    return texts.select("text").mapInPandas(run, "word binary, count bigint").groupBy("word").agg(
        F.sum("count").alias("count"))


class Subwords:
    """Subword ids of words, from a SentencePiece model file."""

    def __init__(self, path: str, kept: dict[bytes, bytes] | None = None) -> None:
        """kept: ids of words that were cut before, as ``pieces`` gives them."""
        from sentencepiece import SentencePieceProcessor
        self.model = SentencePieceProcessor(model_file=path)
        self.size = self.model.get_piece_size() + 1  # the last is the end of a text
        self.kept = {END: np.uint32(self.size - 1).tobytes()} | (kept or {})

    def pieces(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, four bytes each."""
        ids = list(map(self.kept.get, words))
        new = [i for i, known in enumerate(ids) if known is None]
        cut = self.model.encode([words[i].decode(errors="replace") for i in new], num_threads=1)
        for i, found in zip(new, cut):
            ids[i] = array("I", found or [0]).tobytes()  # [0]: characters that the model drops
            if len(self.kept) < _WORDS_KEPT:
                self.kept[words[i]] = ids[i]
        return ids

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each word has."""
        return _ids_in(self.pieces(words))


def _ids_in(pieces: Collection[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """What Subwords.encode gives, from what Subwords.pieces gave."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces)) // 4
    return np.frombuffer(b"".join(pieces), np.uint32).astype(np.int64), lengths


def _previous(slots: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slot before each one in its word; SLOTS at the start of a word."""
    before = np.empty_like(slots)
    before[1:] = slots[:-1]
    before[np.cumsum(lengths) - lengths] = SLOTS
    return before


class KnownWords:
    """Frequent words with their subwords and counts, from rows of word, count and pieces."""

    def __init__(self, rows: list[Row]) -> None:
        self.pieces = {bytes(r.word): bytes(r.pieces) for r in rows}
        self.counts = np.array([r["count"] for r in rows], float)


class Coded:
    """Subwords of some texts, worked out once for each distinct word."""

    def __init__(self, texts: Iterable[str | None], subwords: Subwords) -> None:
        cut = [words_of(t) for t in texts]
        self.distinct = list(set(chain.from_iterable(cut)))
        self.ids, self.lengths = subwords.encode(self.distinct)
        number = {w: i for i, w in enumerate(self.distinct)}
        #: Words of each text, and the number of each word, all texts end to end.
        self.sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        self.words = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64, int(self.sizes.sum()))
        self.firsts = np.cumsum(self.sizes) - self.sizes
        n = self.lengths[self.words]
        self.begins = np.cumsum(n) - n
        #: Where each subword of the texts is in ``ids``, and how many each text has.
        self.at = np.repeat((np.cumsum(self.lengths) - self.lengths)[self.words] - self.begins, n) + np.arange(n.sum())
        self.spans = np.add.reduceat(n, self.firsts)


class Model:
    """Odds of subwords within words, and the attention model on top."""

    def __init__(self, path: str, pieces: np.ndarray, pairs: np.ndarray, ends: np.ndarray) -> None:
        """pieces: count by id; pairs: count by (previous slot, slot); ends: by last slot."""
        self.path = path
        self.slot = slots_of(pieces)
        share = (pieces + 0.1) / (pieces.sum() + 0.1 * len(pieces))
        common = np.bincount(self.slot, share, SLOTS)
        # What a subword takes of its slot: all of it, but for the rare ones.
        self.part = np.log(share / common[self.slot]).astype(np.float32)
        goes_on = pairs.sum(1)
        self.odds = ((pairs + _SMOOTH * common) / (goes_on + _SMOOTH)[:, None]).astype(np.float32)
        stop = (ends + 0.5) / (goes_on[:SLOTS] + ends + 1)
        self.stop, self.go = np.log(stop).astype(np.float32), np.log1p(-stop).astype(np.float32)
        self.stop[self.slot[-1]] = 0  # nothing follows the end of a text
        self.classes = np.zeros(SLOTS, np.int64)
        self.class_odds = np.ones((SLOTS + 1, CLASSES), np.float32)
        self.attention: Attention | None = None

    def word_scores(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots, previous slots and each word's log chance without context."""
        slots = self.slot[ids]
        before = _previous(slots, lengths)
        each = np.log(self.odds[before, slots]) + self.part[ids]
        inner = before < SLOTS
        each[inner] += self.go[before[inner]]
        last = np.cumsum(lengths) - 1
        each[last] += self.stop[slots[last]]
        return slots, before, np.add.reduceat(each, last - lengths + 1)

    def group(self, held: np.ndarray, seed: int = 5) -> None:
        """Put slots that appear in the same texts, by their rows in ``held``, into classes."""
        held = held.astype(np.float32)
        held -= held.mean(0)
        held /= np.linalg.norm(held, axis=1, keepdims=True) + 1e-6
        centres = held[np.random.default_rng(seed).choice(SLOTS, CLASSES, replace=False)]
        for _ in range(12):
            self.classes = (held @ centres.T).argmax(1)
            for k in range(CLASSES):
                if (mine := held[self.classes == k]).size:
                    centres[k] = mine.sum(0) / (np.linalg.norm(mine.sum(0)) + 1e-6)
        for k in range(CLASSES):
            self.class_odds[:, k] = self.odds[:, self.classes == k].sum(1)
        self.attention = Attention(SLOTS + 1, CLASSES)

    def slots_in(self, coded: Coded) -> list[bytes]:
        """The slots of each text, two bytes each, with _FIRST added where a word begins."""
        slots = self.slot[coded.ids].astype(np.uint16)
        slots[np.cumsum(coded.lengths) - coded.lengths] |= _FIRST
        return [part.tobytes() for part in np.split(slots[coded.at], np.cumsum(coded.spans)[:-1])]

    def windows_of(self, coded: Coded) -> tuple[np.ndarray, ...]:
        """Inputs, targets, slots and previous slots of texts, to learn from."""
        return windows_in(self.slots_in(coded))

    def learn(self, some: np.ndarray, inputs: np.ndarray, targets: np.ndarray, flat: np.ndarray, before: np.ndarray,
              rate: float) -> None:
        """One training step of the attention on the windows ``some``."""
        at = targets[some]
        self.attention.learn(inputs[some], self.class_odds.take(before[at], 0), self.classes[flat[at]],
                             (at >= 0).astype(np.float32), rate)

    def start(self, texts: list[str | None], steps: int, seed: int = 5) -> None:
        """Train the attention on a few texts."""
        if not texts:
            return
        rng = np.random.default_rng(seed)
        data = self.windows_of(Coded(texts, Subwords(self.path)))
        for step in range(steps):
            self.learn(rng.integers(0, len(data[0]), _STEP), *data, 0.01 * (1 - step / steps) + 0.0005)

    def shifts(self, slots: np.ndarray, before: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What the context adds to each subword's log chance."""
        inputs, targets = windows(slots, lengths, SLOTS)
        gains, tables, classes = np.zeros(len(slots), np.float32), self.attention.tables(), self.classes[slots]
        for i in range(0, len(inputs), BLOCK):
            at = targets[i:i + BLOCK].ravel()
            scores = self.attention.forward(inputs[i:i + BLOCK], tables)[0].reshape(len(at), -1)
            reached = scores[np.arange(len(at)), classes[at]]
            total = np.einsum("ij,ij->i", self.class_odds.take(before[at], 0), np.exp(scores, out=scores))
            real = at >= 0
            gains[at[real]] = (reached - np.log(total))[real]
        return gains


def _joined(cut: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The slots of some texts end to end, and how many each text has."""
    cut = list(cut)
    spans = np.fromiter(map(len, cut), np.int64, len(cut)) // 2
    return np.frombuffer(b"".join(cut), np.uint16).astype(np.int64), spans


def _slots_and_previous(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slots = flat & (_FIRST - 1)
    return slots, np.where(flat & _FIRST, SLOTS, np.roll(slots, 1))


def windows_in(cut: Iterable[bytes]) -> tuple[np.ndarray, ...]:
    """What Model.windows_of gives, for texts kept as their slots."""
    flat, spans = _joined(cut)
    slots, before = _slots_and_previous(flat)
    return *windows(slots, spans, SLOTS), slots, before


def slots_of(pieces: np.ndarray) -> np.ndarray:
    """Slot of each subword id: its rank by count, the end's own, or the shared last."""
    ranks = np.argsort(np.argsort(-pieces[:-1], kind="stable"), kind="stable") + 1
    return np.append(np.minimum(ranks, SLOTS - 1), 0)


def _added(parts: DataFrame) -> np.ndarray | int:
    """The sum of equally long int64 arrays, one per row in the column ``sums``."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(np.frombuffer(row, np.int64) for batch in batches for row in batch["sums"])
        if np.ndim(total):
            yield pd.DataFrame({"sums": [total.tobytes()]})
    # Tasks add up first, so that the driver gets a few arrays from any number of parts.
    return sum(np.frombuffer(r.sums, np.int64) for r in parts.repartition(32).mapInPandas(add, "sums binary").collect())


def cut_texts(docs: DataFrame, model: Model, known: KnownWords) -> DataFrame:
    """All that learning and scoring need of every text, stored, as cutting words is as much work as either.

    Takes row, text, learnt and mark.  In place of the text come its ``slots``
    (see Model.slots_in) and its words: ``words`` has the number of each known
    one in two bytes, ``is_known`` a byte for every word, ``rare`` the others
    and ``chances`` their log chances without context.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, known))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, known = shared.value
        subwords, number = Subwords(model.path, known.pieces), {w: i for i, w in enumerate(known.pieces)}
        for whole in batches:
            for start in range(0, len(whole), _TEXTS):  # bounds the arrays of a step
                batch = whole.iloc[start:start + _TEXTS]
                coded = Coded(batch["text"], subwords)
                numbers = np.fromiter(map(number.get, coded.distinct, repeat(-1)), np.int64, len(coded.distinct))
                chances = model.word_scores(coded.ids, coded.lengths)[2]
                parts = [coded.words[a:a + n] for a, n in zip(coded.firsts, coded.sizes)]
                rare = [part[numbers[part] < 0] for part in parts]
                parts = [numbers[part] for part in parts]
                yield pd.DataFrame({
                    "row": batch["row"].to_numpy(), "learnt": batch["learnt"].to_numpy(), "mark": batch["mark"].to_numpy(),
                    "slots": model.slots_in(coded), "is_known": [(part >= 0).tobytes() for part in parts],
                    "words": [part[part >= 0].astype(np.uint16).tobytes() for part in parts],
                    "rare": [[coded.distinct[w] for w in part] for part in rare],
                    "chances": [chances[part].astype(np.float32).tobytes() for part in rare]})

    return materialize(docs.mapInPandas(run, "row bigint, learnt boolean, mark bigint, slots binary, is_known binary, "
                                             "words binary, rare array<binary>, chances binary"))


def text_marks(cut: DataFrame) -> np.ndarray:
    """A row per slot, alike for slots that appear in the same training texts.

    Each text adds or subtracts 1 in 64 columns, as the bits of its hash say,
    for every slot it holds, with the logarithm of how often it does.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marks = np.zeros((SLOTS, 64))
        for whole in batches:
            for start in range(0, len(whole), _TEXTS):
                batch = whole.iloc[start:start + _TEXTS]
                flat, spans = _joined(batch["slots"])
                text = np.repeat(np.arange(len(batch)), spans)
                held = np.bincount(text * SLOTS + (flat & (_FIRST - 1)), minlength=len(batch) * SLOTS)
                signs = (batch["mark"].to_numpy(np.int64)[:, None] >> np.arange(64) & 1) * 2 - 1
                marks += np.log1p(held, dtype=np.float32).reshape(-1, SLOTS).T @ signs.astype(np.float32)
        yield pd.DataFrame({"sums": [np.rint(marks / _UNIT).astype(np.int64).tobytes()]})

    return (np.zeros(SLOTS * 64) + _added(cut.mapInPandas(run, "sums binary"))).reshape(SLOTS, 64) * _UNIT


def train_attention(cut: DataFrame, model: Model) -> int:
    """Train the model's attention on every window of all training texts, as cut_texts stored them.

    Every task goes on from the same weights with its own texts; the model gets
    the mean of the results by number of windows.  Returns that number.
    """
    shared = cut.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = copy.copy(shared.value)
        model.attention = copy.deepcopy(model.attention)  # a later task may get the same object
        rng, seen = np.random.default_rng(5), 0
        for whole in batches:
            for start in range(0, len(whole), _TEXTS):
                data = windows_in(whole["slots"].iloc[start:start + _TEXTS])
                order = rng.permutation(len(data[0]))
                for i in range(0, len(order), _STEP):
                    model.learn(order[i:i + _STEP], *data, _RATE)
                seen += len(order)
        weights = np.concatenate([w.ravel() for w in model.attention.w.values()]).astype(float)
        yield pd.DataFrame({"sums": [np.append(np.rint(weights * seen / _UNIT), seen).astype(np.int64).tobytes()]})

    sums = _added(cut.select("slots").mapInPandas(run, "sums binary"))
    if not np.ndim(sums) or not sums[-1]:
        return 0
    mean, start = (sums[:-1] / sums[-1] * _UNIT).astype(np.float32), 0
    for name, w in model.attention.w.items():
        model.attention.w[name] = mean[start:start + w.size].reshape(w.shape)
        start += w.size
    return int(sums[-1])


def with_pieces(counts: DataFrame, path: str) -> DataFrame:
    """Adds the subwords of each word (see Subwords.pieces) to word and count."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        subwords = Subwords(path)
        for batch in batches:
            yield batch.assign(pieces=subwords.pieces(batch["word"].tolist()))
    return counts.mapInPandas(run, "word binary, count bigint, pieces binary")


def count_subwords(counts: DataFrame, path: str) -> Model:
    """A model without attention, from word counts (word, count, pieces).

    The tables that come to the driver are bounded by the number of subwords
    and by SLOTS squared, however many words there are.
    """
    size = Subwords(path).size

    def pieces_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, lengths = _ids_in(batch["pieces"])
            seen = np.bincount(ids, np.repeat(batch["count"].to_numpy(float), lengths), size)
            yield pd.DataFrame({"id": np.flatnonzero(seen), "count": seen[seen > 0].astype(np.int64)})

    counts, pieces = counts.select("count", "pieces"), np.zeros(size)
    for r in counts.mapInPandas(pieces_of, "id bigint, count bigint").groupBy("id").agg(F.sum("count")).collect():
        pieces[r[0]] = r[1]
    slot = slots_of(pieces)

    def pairs_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, lengths = _ids_in(batch["pieces"])
            slots, weights = slot[ids], np.repeat(batch["count"].to_numpy(np.int64), lengths)
            last = np.cumsum(lengths) - 1
            key = np.concatenate([_previous(slots, lengths) * (SLOTS + 1) + slots, slots[last] * (SLOTS + 1) + SLOTS])
            frame = pd.DataFrame({"pair": key, "count": np.concatenate([weights, weights[last]])})
            yield frame.groupby("pair", as_index=False).sum()

    pairs = np.zeros((SLOTS + 1) ** 2)
    found = counts.mapInPandas(pairs_of, "pair bigint, count bigint").groupBy("pair").agg(F.sum("count").alias("count"))
    frame = found.toPandas()
    pairs[frame["pair"].to_numpy(np.int64)] = frame["count"]
    pairs = pairs.reshape(SLOTS + 1, SLOTS + 1)
    return Model(path, pieces, pairs[:, :SLOTS], pairs[:SLOTS, SLOTS])


def score_texts(docs: DataFrame, held_out: Column, model_file: str | None = None, sample_texts: int = 400,
                steps: int = 400) -> DataFrame:
    """Word-count and model scores of every row of ``docs`` (doc_id, text).

    Learns from the rows for which ``held_out`` is false.  Returns doc_id,
    held_out, n_tokens (words and the end), n_known (those seen in training),
    train_tokens, base_score and score, both log10 chances of the whole text;
    base_score uses smoothed word counts.  The attention weights start with
    ``steps`` steps on ``sample_texts`` documents, picked by a hash of their id,
    and are then trained on all.  Null texts count as empty.  An empty table
    gives an empty result; without training rows all subwords count alike.  The
    model file must exist on every executor and defaults to the 32k piece model
    in the folder named by TOKENIZER_DIR.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = materialize(with_pieces(count_words(training), path))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    known = KnownWords(counts.orderBy(F.desc("count"), "word").limit(KNOWN_WORDS).collect())
    picked = (training.select("doc_id", "text").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts)
              .select("text").collect())
    model = count_subwords(counts, path)
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    cut = cut_texts(numbered.select("row", "text", F.coalesce(~F.col("held_out"), F.lit(False)).alias("learnt"),
                                    F.xxhash64("doc_id", "text").alias("mark")), model, known)
    learnt = cut.where("learnt")
    model.group(text_marks(learnt))
    model.start([r.text for r in picked], steps)
    train_attention(learnt, model)
    all_words = total + 0.1 * distinct or 1.0  # without training rows there is no word to share it
    spelled_alone = model.word_scores(*_ids_in(known.pieces.values()))[2] if known.pieces else np.zeros(0)
    shared = docs.sparkSession.sparkContext.broadcast((model, np.log10(known.counts + 0.1), spelled_alone))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, logs, spelled_alone = shared.value
        for whole in batches:
            for start in range(0, len(whole), _TEXTS):
                batch = whole.iloc[start:start + _TEXTS]
                flat, spans = _joined(batch["slots"])
                slots, before = _slots_and_previous(flat)
                is_known = np.frombuffer(b"".join(batch["is_known"]), bool)
                words = np.frombuffer(b"".join(batch["words"]), np.uint16)
                sizes = np.fromiter(map(len, batch["is_known"]), np.int64, len(batch))
                firsts = np.cumsum(sizes) - sizes
                spelled = np.add.reduceat(model.shifts(slots, before, spans), np.flatnonzero(flat & _FIRST), dtype=float)
                spelled[is_known] += spelled_alone[words]
                spelled[~is_known] += np.frombuffer(b"".join(batch["chances"]), np.float32)
                spelled += np.log(1 - WHOLE)
                # A word comes whole from those seen or is spelled in subwords. The join below scores the rare ones.
                local, score = np.zeros(len(spelled)), np.zeros(len(spelled))
                local[is_known] = logs[words]
                score[is_known] = np.logaddexp(logs[words] * np.log(10) + np.log(WHOLE / all_words), spelled[is_known])
                n_known = np.add.reduceat(is_known.astype(np.int64), firsts)
                yield pd.DataFrame({
                    "row": batch["row"].to_numpy(), "n_tokens": sizes, "logs_model": np.add.reduceat(score, firsts),
                    "known": n_known, "logs": np.add.reduceat(local, firsts), "word": batch["rare"].to_numpy(),
                    "spelled": np.split(spelled[~is_known], np.cumsum(sizes - n_known)[:-1])})

    columns = ("row bigint, n_tokens bigint, logs_model double, known bigint, logs double, "
               "word array<binary>, spelled array<double>")
    scored = materialize(cut.drop("learnt", "mark").mapInPandas(run, columns))
    seen = F.coalesce("count", F.lit(0))
    either = F.when(seen > 0, F.log((seen + 0.1) * F.lit(WHOLE / all_words) + F.exp("spelled"))).otherwise(F.col("spelled"))
    rare = (scored.select("row", F.explode(F.arrays_zip("word", "spelled")).alias("r")).select("row", "r.word", "r.spelled")
            .join(counts, "word", "left").groupBy("row")
            .agg(F.sum((seen > 0).cast("bigint")).alias("rare_known"), F.sum(F.log10(seen + 0.1)).alias("rare_logs"),
                 F.sum(either).alias("rare_model")))
    score = (F.col("logs_model") + F.coalesce("rare_model", F.lit(0.0))) / float(np.log(10))
    base = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * F.log10(
        F.lit(total + 0.1 * (distinct + 1)))
    return (numbered.select("row", "doc_id", "held_out").join(scored.drop("word", "spelled"), "row").join(rare, "row", "left")
            .select("doc_id", "held_out", "n_tokens",
                    (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("bigint").alias("train_tokens"), base.alias("base_score"),
                    score.alias("score")))
