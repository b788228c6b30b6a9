"""Column expressions on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tagtrail.functions.text import (
    event_day,
    keep_word,
    log_day,
    parse_id,
    split_fields,
    split_tags,
    start_instant,
    words,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_split_fields_whitespace_runs(spark):
    v = F.col("v")
    assert one(spark, split_fields(v), "a\tb  c") == ["a", "b", "c"]
    assert one(spark, split_fields(v), "  a b") == ["", "a", "b"]
    assert one(spark, split_fields(v), "a b \t") == ["a", "b"]
    assert one(spark, split_fields(v), "") == [""]
    assert one(spark, split_fields(v), "a\x0bb\x0cc\rd") == ["a", "b", "c", "d"]
    # a no-break space is not whitespace here
    assert one(spark, split_fields(v), "a b c") == ["a b", "c"]


def test_parse_id(spark):
    v = F.col("v")
    assert one(spark, parse_id(v, "int"), "+007") == 7
    assert one(spark, parse_id(v, "int"), "-12") == -12
    assert one(spark, parse_id(v, "int"), "2147483648") is None
    assert one(spark, parse_id(v, "bigint"), "2147483648") == 2147483648
    assert one(spark, parse_id(v, "bigint"), "9223372036854775808") is None
    for bad in ["", "-", "1.5", "null", " 7", "7a", "٣"]:
        assert one(spark, parse_id(v, "int"), bad) is None, bad


def test_split_tags(spark):
    v = F.col("v")
    assert one(spark, split_tags(v), "a,,b,,") == ["a", "", "b"]
    assert one(spark, split_tags(v), ",") == []
    assert one(spark, split_tags(v), "Jazz,jazz") == ["Jazz", "jazz"]
    assert one(spark, split_tags(v), ",a") == ["", "a"]


def test_log_day(spark):
    v = F.col("v")
    assert one(spark, log_day(v), "20230605002356189") == "20230605"
    assert one(spark, log_day(v), "2023-06-05T00:23:56") == "2023-06-"
    assert one(spark, log_day(v), "2023060") is None


def test_words(spark):
    v = F.col("v")
    assert one(spark, words(v), "The café don't x_y 3rd") == ["the", "caf", "don", "t", "x_y", "3rd"]
    assert one(spark, words(v), "") == []


def test_keep_word(spark):
    df = spark.createDataFrame([(w,) for w in ["the", "The", "2016", "3rd", "AND", "in"]], "v string")
    kept = [r.v for r in df.where(keep_word(F.col("v"))).collect()]
    assert kept == ["The", "3rd", "AND"]
    folded = [r.v for r in df.where(keep_word(F.col("v"), case_sensitive=False)).collect()]
    assert folded == ["3rd"]


def test_start_instant_and_day(spark):
    v = F.col("v")
    assert one(spark, start_instant(v), "2023-06-12T23:30:00-0200") == dt.datetime(2023, 6, 13, 1, 30)
    assert one(spark, start_instant(v), "2023-06-12T13:55:00") == dt.datetime(2023, 6, 12, 13, 55)
    assert one(spark, start_instant(v), "2023-06-12") == dt.datetime(2023, 6, 12)
    for bad in ["TBA", "2023-13-01", "12/06/2023", None]:
        assert one(spark, start_instant(v), bad) is None
    assert one(spark, event_day(start_instant(v)), "2023-06-12T23:30:00-0200") == "2023-06-13"
    assert one(spark, event_day(start_instant(v)), "TBA") == "2000-01-01"


def test_event_day_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        v = F.col("v")
        assert one(spark, event_day(start_instant(v)), "2023-06-12T23:30:00+0000") == "2023-06-12"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
