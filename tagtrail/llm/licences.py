"""Finding known licences in documents by digest.

A text is brought into a canonical form in which case, punctuation, white
space, line lengths, copyright statements and British or American spelling make no difference.
The digest of the whole form is looked up among those of known licence texts,
and the digest of each line among those of known one-line notices.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Full texts of common licences, one file per licence.
TEXTS = Path(__file__).parent / "licence_texts"

#: Names as notices write them.
_NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MIT": ["MIT License", "MIT licence terms"],
    "GPL-2": ["GNU General Public License, version 2", "GNU GPL v2", "GPL v2"],
    "GPL-3": ["GNU General Public License, version 3", "GNU GPL v3", "GPL v3"],
    "LGPL-3": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
} | {f"CC-{kind}-4.0": [f"CC {kind} 4.0", f"Creative Commons {kind} 4.0"]
     for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")}
_OPENINGS = ["Licensed under", "Released under", "Distributed under", "Published under", "Available under",
             "This work is licensed under", "This file is licensed under", "This software is licensed under"]

#: Parts of words that are spelled in two ways in licence texts.
SPELLINGS = {"licenc": "licens", "organis": "organiz", "recognis": "recogniz", "authoris": "authoriz",
             "favour": "favor", "honour": "honor", "labour": "labor", "behaviour": "behavior"}

_BLANK_LINE = r"\n[^\p{L}\p{N}\n]*\n"
#: The rest of a copyright statement, of any length: up to a blank line or a word that begins or belongs to other text.
_HOLDER = (rf"[\s\S]*?(?=\z|{_BLANK_LINE}|\b(?:permission|redistribution|everyone|this|licen[cs]ed|released|distributed|published"
           r"|available|developed|you|may|must|shall|not|no|only|use|used)\b)")
#: Copyright statements in lower case; the first group is what stays.
_STATEMENTS = [
    # With a year or a placeholder, anywhere.
    r"()(?:\bcopyright\b|\(c\)|©)[\s:,]*(?:(?:\(c\)|©)\s*)?(?=\d{4}|[<\[{])" + _HOLDER,
    # With a sign and a holder, on a line of its own.
    r"(\A|[^,\s]\s*\n)[^\p{L}\p{N}\n©]*(?:copyright\s*(?:\(c\)|©)|©)\s*(?=\p{L})" + _HOLDER,
    # With a holder alone, at the start of a paragraph.
    rf"(\A|{_BLANK_LINE})[^\p{{L}}\p{{N}}\n]*copyright\s+(?!(?:and|or|in|is|laws?|licen[cs]es?|notices?|holders?|owners?"
    r"|statements?|interests?|protection)\b)(?=\p{L})" + _HOLDER,
    r"()<copyright notice>", r"()\ball\s+rights\s+reserved\b"]


def canonical(text: Column) -> Column:
    """Lower-case words parted by single blanks, line breaks kept.

    Copyright statements vanish, wherever lines are wrapped, and both spellings of a word end up the same.
    """
    text = F.lower(text)
    for statement in _STATEMENTS:
        text = F.regexp_replace(text, statement, "$1\n")
    for ours, theirs in SPELLINGS.items():
        text = F.replace(text, F.lit(ours), F.lit(theirs))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(text, r" ?\n[ \n]*", "\n")


def _whole(form: Column) -> Column:
    return F.trim(F.translate(form, "\n", " "))


def known_licences(spark: SparkSession) -> DataFrame:
    """licence, kind (text or notice) and digest of everything that is recognised."""
    texts = [(p.stem, "text", p.read_text(encoding="utf-8")) for p in sorted(TEXTS.glob("*.txt"))]
    notices = [(licence, "notice", f"{opening} {article}{name}") for licence, names in _NAMES.items()
               for name in names for opening in _OPENINGS for article in ("", "the ")]
    rows = spark.createDataFrame(texts + notices, "licence string, kind string, text string")
    return rows.select("licence", "kind", F.sha2(_whole(canonical(F.col("text"))), 256).alias("digest")).distinct()


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, licence and notices of every row of ``docs`` (doc_id, text).

    ``licence`` names the licence that the entire text is, else null;
    ``notices`` lists the licences that single lines name, sorted, without
    repeats.  Null and empty texts match nothing.  ``known`` is a short list
    (see ``known_licences``), so Spark broadcasts it by its size.
    """
    forms = docs.select("doc_id", F.monotonically_increasing_id().alias("_row"),
                        canonical(F.coalesce("text", F.lit(""))).alias("_form"))
    parts = F.concat(
        F.array(F.struct(F.lit("text").alias("kind"), F.sha2(_whole(F.col("_form")), 256).alias("digest"))),
        F.transform(F.split("_form", "\n"),
                    lambda line: F.struct(F.lit("notice").alias("kind"), F.sha2(F.trim(line), 256).alias("digest"))))
    found = (forms.select("doc_id", "_row", F.explode(parts).alias("_part")).select("doc_id", "_row", "_part.*")
             .join(known, ["kind", "digest"], "left"))
    return (found.groupBy("_row", "doc_id")
            .agg(F.min(F.when(F.col("kind") == "text", F.col("licence"))).alias("licence"),
                 F.sort_array(F.collect_set(F.when(F.col("kind") == "notice", F.col("licence")))).alias("notices"))
            .drop("_row"))
