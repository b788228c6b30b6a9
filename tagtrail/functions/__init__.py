"""Column expressions shared by the parsers and the word counters."""

from tagtrail.functions.text import (
    STOP_WORDS,
    WHITESPACE,
    event_day,
    field_at,
    log_day,
    parse_id,
    split_fields,
    split_tags,
    word_runs,
    words,
)

__all__ = [
    "STOP_WORDS",
    "WHITESPACE",
    "event_day",
    "field_at",
    "log_day",
    "parse_id",
    "split_fields",
    "split_tags",
    "word_runs",
    "words",
]
