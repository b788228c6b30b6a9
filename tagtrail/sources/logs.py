"""Parsing raw bid-log lines.

A line is tab separated, but a user-agent field holds spaces and fields may
be empty, so positions are counted on whitespace tokens: the timestamp is
token 2, the city id the 15th-last token and the tag-list id the 2nd-last.
Every line is either accepted or rejected with a reason, never both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.frames import add_columns_once
from tagtrail.functions.text import WHITESPACE, field_at, log_day, parse_id

MIN_TOKENS = 15
DAY_POSITION = 2
CITY_POSITION = -15
TAGS_POSITION = -2


def classify_log_lines(bid_log: DataFrame) -> DataFrame:
    """Every bid-log line with its parse.

    Columns: log_file, line_no, value, day, city_id int, tags_id bigint and
    reason, null for an accepted line, else the first of 'too_few_tokens',
    'bad_day', 'bad_city_id', 'bad_tags_id' that applies.

    The parsed fields are added with add_columns_once, so a filter on them
    (accepted lines only, say) is not rewritten in terms of the raw line and
    each line is split into tokens once.
    """
    # Split at whitespace runs without first trimming the line: a line ending
    # in whitespace then has one extra empty last token, which is left out by
    # shifting positions counted from the end.  This saves a regex pass over
    # every line and gives the same tokens as trimming first.
    tok = F.col("_tokens")
    trail = F.when((F.size(tok) > 1) & (F.element_at(tok, -1) == ""), 1).otherwise(0)
    fields = F.struct(
        (F.size(tok) - F.col("_trail")).alias("_n"),
        log_day(field_at(tok, DAY_POSITION)).alias("day"),
        parse_id(F.try_element_at(tok, F.lit(CITY_POSITION) - F.col("_trail")), "int").alias("city_id"),
        parse_id(F.try_element_at(tok, F.lit(TAGS_POSITION) - F.col("_trail")), "bigint").alias("tags_id"),
    )
    tokens = bid_log.select("log_file", "line_no", "value",
                            F.split(F.col("value"), WHITESPACE + "+").alias("_tokens"))
    tokens = add_columns_once(tokens, _trail=trail)
    parsed = add_columns_once(tokens, _f=fields).select("log_file", "line_no", "value", "_f.*")
    reason = (
        F.when(F.col("_n") < MIN_TOKENS, F.lit("too_few_tokens"))
        .when(F.col("day").isNull(), F.lit("bad_day"))
        .when(F.col("city_id").isNull(), F.lit("bad_city_id"))
        .when(F.col("tags_id").isNull(), F.lit("bad_tags_id"))
    )
    return parsed.withColumn("reason", reason).drop("_n")


def parsed_logs(bid_log: DataFrame) -> DataFrame:
    """Accepted lines: log_file, line_no, day, city_id, tags_id."""
    return (
        classify_log_lines(bid_log)
        .where(F.col("reason").isNull())
        .select("log_file", "line_no", "day", "city_id", "tags_id")
    )


def log_rejects(bid_log: DataFrame) -> DataFrame:
    """Rejected lines: log_file, line_no, value verbatim and reason."""
    return (
        classify_log_lines(bid_log)
        .where(F.col("reason").isNotNull())
        .select("log_file", "line_no", "value", "reason")
    )
