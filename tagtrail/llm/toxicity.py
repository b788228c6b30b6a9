"""Scoring toxic clauses with a weighted pattern grammar.

Words become symbols: insult, threat, person, negation, report or other.  Small
weighted transducers read the symbols of a clause side by side, each adding its
factor to a match: an insult aimed at a person weighs more, a negated or
reported one less, and a threat counts only with a person.  The weight of an
insult is the share of toxic documents among the labelled ones that hold it, so
labels extend the built-in word list to words and languages it lacks.  A built-in
insult starts from its own weight, which only clean documents can lower.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Insults by word stem, with a weight for when labels say nothing about them.
INSULTS = """idiot moron stupid pathetic worthless loser scum disgusting imbecile dumbass bastard asshole
    trottel dummkopf abschaum arschloch versager widerlich idiote connard salaud crétin imbécile abruti
    estúpid imbécil gilipollas escoria cabrón""".split()
THREATS = "kill hurt destroy strangle murder töten umbringen tuer frapper matar golpear".split()
PERSONS = """you your yours he him his she her they them their du dich dir ihr euch er sie tu toi te vous il elle
    ils tú te usted él ella ellos""".split()
NEGATIONS = "not never isn't aren't wasn't don't nicht kein keine nie pas jamais nunca tampoco".split()
REPORTS = "said says called calls wrote claimed quoted sagte nannte schrieb disait écrivait dijo llamó escribió".split()
INSULT_WEIGHT = 0.7
#: Labelled documents that an insult's weight starts from, at the usual share of toxic ones.
DOUBT = 4
#: Labelled documents up to which every task gets the whole list of them.
SHORT_LIST = 1 << 21
#: Power that lets a learnt stem of some clean documents count only beside others.
CAUTION = 5
SHORTEST_STEM, LONGEST_STEM = 4, 8
#: Words that a task remembers; it works them out again beyond that.
WORDS_KEPT = 1 << 17

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:\n|]+")

#: Each transducer maps (state, symbol) to (next state, factor for a match on
#: that symbol); a pair that is missing keeps the state, with factor 1.
_AIMED = {("-", "person"): ("aimed", 1), ("-", "insult"): ("-", 0.8), ("aimed", "insult"): ("aimed", 1.1)}
_NEGATED = {("-", "negation"): ("near", 1), ("near", "insult"): ("-", 0.4), ("near", "threat"): ("-", 0.2),
            ("near", "other"): ("far", 1), ("near", "person"): ("far", 1), ("far", "negation"): ("near", 1),
            ("far", "insult"): ("-", 0.4), ("far", "threat"): ("-", 0.2), ("far", "other"): ("-", 1),
            ("far", "person"): ("-", 1)}
_REPORTED = {("-", "report"): ("told", 1), ("told", "insult"): ("told", 0.6), ("told", "threat"): ("told", 0.3)}
GRAMMAR = (_AIMED, _NEGATED, _REPORTED)


def clause_score(symbols: list[tuple[str, float]]) -> float:
    """Chance that a clause is toxic, from its (symbol, weight) sequence."""
    states, clean = ["-"] * len(GRAMMAR), 1.0
    persons = any(symbol == "person" for symbol, _ in symbols)
    for symbol, weight in symbols:
        for i, arcs in enumerate(GRAMMAR):
            states[i], factor = arcs.get((states[i], symbol), (states[i], 1))
            weight *= factor
        if symbol == "insult" or symbol == "threat" and persons:
            clean *= 1 - min(weight, 0.99)
    return 1 - clean


class Lexicon(dict[str, tuple[str, float]]):
    """Symbol and weight of each word, worked out when the word is first met.

    Only insults and threats weigh anything.
    """

    def __init__(self, stems: dict[str, float]) -> None:
        super().__init__()
        self.stems = stems
        self.listed = {word: (symbol, weight) for symbol, words, weight in (
            ("person", PERSONS, 0.0), ("negation", NEGATIONS, 0.0), ("report", REPORTS, 0.0),
            ("threat", THREATS, INSULT_WEIGHT)) for word in words}

    def __missing__(self, word: str) -> tuple[str, float]:
        found = [self.stems[word[:n]] for n in range(SHORTEST_STEM, LONGEST_STEM + 1) if word[:n] in self.stems]
        if len(self) >= WORDS_KEPT:
            self.clear()
        listed = self.listed.get(word, ("other", 0.0))
        # A threat stays one unless labels give it more weight.
        self[word] = ("insult", max(found)) if found and max(found) > listed[1] else listed
        return self[word]


def text_score(text: str | None, lexicon: Lexicon) -> float:
    """Chance that a text is toxic: that any of its clauses is. Empty: 0."""
    text = (text or "").lower()
    # Most texts hold no match, which their distinct words tell quickly.
    if not any(lexicon[word][1] for word in set(_WORD.findall(text))):
        return 0.0
    clean = 1.0
    for clause in _CLAUSE_END.split(text):
        symbols = [lexicon[word] for word in _WORD.findall(clause)]
        if any(weight for _, weight in symbols):
            clean *= 1 - clause_score(symbols)
    return 1 - clean


def learn_stems(docs: DataFrame, labels: DataFrame, learn_from: Column, most_stems: int = 5_000) -> dict[str, float]:
    """Weights of word stems that labelled documents show to be insults.

    Learns from all labelled documents for which ``learn_from`` holds.  A new
    stem counts when it occurs in at least four toxic documents and one in 200
    of them, and when nine in ten documents that hold it are toxic.  The
    ``most_stems`` most frequent go to the driver.  Built-in stems start from
    ``INSULT_WEIGHT``: toxic documents raise it and clean ones lower it.
    """
    known = (labels.where(F.col("toxic").isNotNull() & learn_from).groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    seen, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    built_in = {stem[:LONGEST_STEM]: INSULT_WEIGHT for stem in INSULTS}
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    stems = F.array_distinct(F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(SHORTEST_STEM), F.least(F.length(w), F.lit(LONGEST_STEM))), lambda n: F.substring(w, F.lit(1), n)))))
    # With a short list of ids the texts stay where they are.
    learnt = docs.select("doc_id", "text").join(F.broadcast(known) if seen <= SHORT_LIST else known, "doc_id").select("toxic", stems.alias("stems"))
    least, usual = max(4, toxic // 200), toxic / max(seen, 1)
    # A plain explode would have Spark work out the stems of all texts before the join, to skip empty lists.
    rows = (learnt.select("toxic", F.explode_outer("stems").alias("stem")).where("stem IS NOT NULL").groupBy("stem")
            .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all"))
            .withColumn("built_in", F.col("stem").isin(list(built_in)))
            .where(F.col("built_in") | (F.col("toxic") >= least) & (F.col("toxic") >= 0.9 * F.col("all")))
            .orderBy(F.desc("built_in"), F.desc("toxic"), "stem").limit(most_stems + len(built_in)).collect())
    def share(r: Row, before: float) -> float:
        return (r.toxic + DOUBT * before) / (r["all"] + DOUBT)
    return built_in | {r.stem: share(r, INSULT_WEIGHT) if r.built_in else share(r, usual) ** CAUTION for r in rows}


def score_toxicity(text: Column, stems: dict[str, float]) -> Column:
    """Toxicity of a text column from 0 to 1; null and empty texts score 0."""
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(stems)
        for texts in batches:
            yield pd.Series([text_score(t, lexicon) for t in texts], dtype=float)
    return run(text)
