"""Text and field expressions.  All are built-in Spark expressions, so they
run inside whole-stage code generation and never call Python per row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace class of line tokenisation: space, tab, line feed, vertical
# tab, form feed and carriage return (the classic regex \s class).
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# Words dropped from event descriptions before counting.
STOP_WORDS = ("a", "and", "for", "to", "the", "you", "in")

# A word is a maximal run of ASCII letters, digits and underscore.
WORD_PATTERN = "[A-Za-z0-9_]+"

# Day given to events without a start time, and city given to events
# without a place, location or city.
DEFAULT_DAY = "2000-01-01"
UNKNOWN_CITY = "Unknown"

_INT_TEXT = "^[+-]?[0-9]+\\z"
_MICROS_PER_DAY = 86_400_000_000


def split_fields(c: Column) -> Column:
    """Tokens of a line: trailing whitespace removed, then split at runs of
    whitespace.  Leading whitespace yields an empty first token and an empty
    line yields one empty token."""
    return F.split(F.regexp_replace(c, WHITESPACE + "+\\z", ""), WHITESPACE + "+")


def field_at(tokens: Column, position: int) -> Column:
    """Token at a 1-based position; negative positions count from the end.
    Missing positions give null."""
    return F.try_element_at(tokens, F.lit(position))


def parse_id(c: Column, kind: str) -> Column:
    """Decimal integer with optional sign and leading zeros, or null when the
    text is not one or is out of range for ``kind`` ('int' or 'bigint')."""
    return F.when(c.rlike(_INT_TEXT), c.try_cast(kind))


def split_tags(c: Column) -> Column:
    """Comma-separated tag list with trailing empty entries removed: 'a,,b,'
    gives [a, '', b] and ',' gives []."""
    stripped = F.regexp_replace(c, ",+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1)
    )


def log_day(c: Column) -> Column:
    """First eight characters of a log timestamp, or null when shorter."""
    return F.when(F.length(c) >= 8, F.substring(c, 1, 8))


def word_runs(c: Column) -> Column:
    """Maximal runs of ASCII word characters, in text order, case kept."""
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)


def words(c: Column) -> Column:
    """Lower-cased word runs of a text ('café' gives 'caf')."""
    return F.transform(word_runs(c), lambda w: F.lower(w))


def keep_word(w: Column, stop_words: Iterable[str] = STOP_WORDS,
              case_sensitive: bool = True) -> Column:
    """True for a description word that is counted: not digits only and not
    a stop word (compared as written, or lower-cased when not case
    sensitive)."""
    stops = list(stop_words)
    probe = w if case_sensitive else F.lower(w)
    return ~w.rlike("^[0-9]+\\z") & ~probe.isin(stops)


def event_day(ts: Column) -> Column:
    """UTC calendar day of an instant as yyyy-MM-dd, or the default day for
    null.  Computed from epoch microseconds, so the session time zone has no
    effect."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.coalesce(F.date_from_unix_date(days).cast("string"), F.lit(DEFAULT_DAY))


def city_or_unknown(c: Column) -> Column:
    """Event city, or 'Unknown' when missing; an empty string stays."""
    return F.coalesce(c, F.lit(UNKNOWN_CITY))


def start_instant(raw: Column) -> Column:
    """Read an event start text as an instant: a date-time with an offset
    such as +0200 at that offset, one without offset as UTC, a bare date as
    midnight UTC.  Any other text gives null."""
    with_offset = raw.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}\\z")
    no_offset = raw.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\z")
    bare_date = raw.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z")
    text = (
        F.when(with_offset, raw)
        .when(no_offset, F.concat(raw, F.lit("+0000")))
        .when(bare_date, F.concat(raw, F.lit("T00:00:00+0000")))
    )
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
