"""Fingerprints of texts as Merkle trees.

A text is cut into phrases of about six words, which together hold every
character.  Words themselves say where a phrase ends, so phrases after an edit
are cut as before.  Phrases hang under their paragraph (a line) and paragraphs
under their section (up to a blank line).  A fingerprint holds the root digest and the short
digests of all phrases in their branches: equal roots mean equal texts, and
branches that differ show where texts do.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.session import materialize

#: A word with the white space before it.  Characters of scripts written without spaces stand alone.
_WORD = re.compile(r"\s*(?:[^\s\u2e80-\U0010ffff]{1,64}|\S)|\s+")
#: Words of a phrase on average and at most.
_MEAN_WORDS, _MOST_WORDS = 6, 24
_LEAF_BYTES = 3
_LEAF_CHARS = 4  # base64 of a leaf's digest


def _digest(data: bytes, size: int = 16) -> bytes:
    return hashlib.blake2b(data, digest_size=size).digest()


def _phrases(line: str) -> list[str]:
    """Pieces of a line that end after every word with a fitting hash."""
    out, start, end, words = [], 0, 0, 0
    for word in _WORD.findall(line):
        end += len(word)
        words += 1
        if words == _MOST_WORDS or crc32(word.encode()) % _MEAN_WORDS == 0:
            out.append(line[start:end])
            start, words = end, 0
    return out if start == len(line) else [*out, line[start:]]


def fingerprint(text: str) -> str:
    """Root digest, then sections after '/', paragraphs after ' ', phrases joined."""
    sections: list[list[bytes]] = [[]]
    for paragraph in text.split("\n"):
        if not paragraph and sections[-1]:
            sections.append([])
        else:
            sections[-1].append(b"".join([_digest(p.encode(), _LEAF_BYTES) for p in _phrases(paragraph)]))
    # The digest of the whole text makes the root exact; short leaves alone could collide.
    tree = _digest(b"".join(_digest(b"".join([_digest(p) for p in s])) for s in sections) + _digest(text.encode()))
    return tree.hex() + "".join("/" + " ".join([base64.urlsafe_b64encode(p).decode() for p in s]) for s in sections)


def _branches(mark: str) -> list[list[str]]:
    return [s.split(" ") for s in mark[33:].split("/")]


def _leaves(mark: str) -> Counter:
    return Counter(p[i:i + _LEAF_CHARS] for s in _branches(mark) for p in s for i in range(0, len(p), _LEAF_CHARS))


def changed_branches(a: str, b: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """(section, paragraph) places, from 0, of paragraphs that only ``a`` has, and only ``b``."""
    def without(mark: str, other: str) -> list[tuple[int, int]]:
        held, out = Counter(p for s in _branches(other) for p in s), []
        for i, section in enumerate(_branches(mark)):
            for j, paragraph in enumerate(section):
                if held[paragraph]:
                    held[paragraph] -= 1
                else:
                    out.append((i, j))
        return out
    return without(a, b), without(b, a)


def likeness(a: str, b: str) -> float:
    """Share of phrases that two fingerprints have in common, 1 for equal texts."""
    if a[:32] == b[:32]:
        return 1.0
    x, y = _leaves(a), _leaves(b)
    return 2 * (x & y).total() / max(1, x.total() + y.total())


def _edit(text: str, mark: str, following: str, following_mark: str) -> tuple:
    """What becomes of a text whose last quarter is replaced by the start of the next."""
    cut = len(text) // 4
    edited = text[:len(text) - cut] + following[:cut]
    edited_mark = fingerprint(edited)
    return (hashlib.sha256(edited.encode()).hexdigest(), mark, edited_mark,
            likeness(mark, edited_mark), likeness(mark, following_mark))


_RESULTS = ["edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
_RESULT_TYPES = "edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs each text of a sorted partition with the next one.

    The first text is passed on in ``edge`` for the partition before, and the
    last one as it waits for the partition after.
    """
    columns = ["doc_id", "n_chars", *_RESULTS, "edge"]
    held = None
    for batch in batches:
        out = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            mark = fingerprint(text)
            if held is not None:
                out.append((held[0], len(held[1]), *_edit(held[1], held[2], text, mark), held[1] if held[3] else None))
            held = (doc_id, text, mark, held is None)
        yield pd.DataFrame(out, columns=columns)
    if held is not None:
        yield pd.DataFrame([(held[0], len(held[1]), None, held[2], None, None, None, held[1])], columns=columns)


def _finish(texts: pd.Series, followings: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_edit(t, fingerprint(t), f, fingerprint(f)) for t, f in zip(texts, followings)],
                        columns=_RESULTS)


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs`` (doc_id, text) and of an edited copy.

    In the copy the last quarter of the characters gives way to the first as
    many of the next document by doc_id; the last document is followed by the
    first.  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, and near_edited and near_next, the likeness to the
    copy's and to the next document's fingerprint.  Null texts count as empty,
    a null doc_id comes first, and rows with equal ids are ordered by text.
    """
    placed = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
              # As text, since pandas would turn ids beside a null into floats.
              .select(F.col("doc_id").cast("string"), "text"))
    walked = materialize(placed.mapInPandas(_walk, f"doc_id string, n_chars bigint, {_RESULT_TYPES}, edge string"))
    walked = walked.withColumn("doc_id", F.col("doc_id").cast("bigint"))
    finish = F.pandas_udf(_finish, _RESULT_TYPES)
    # At most two rows per partition, in one task.
    order = Window.orderBy("doc_id", "edge")
    first = F.first("edge").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    edges = (walked.where(F.col("edge").isNotNull())
             .withColumn("_next", F.coalesce(F.lead("edge").over(order), first))
             .where(F.col("edited_sha256").isNull())
             .select("doc_id", "n_chars", finish("edge", "_next").alias("_result")).select("doc_id", "n_chars", "_result.*"))
    return walked.where(F.col("edited_sha256").isNotNull()).drop("edge").unionByName(edges)
