"""Laws that hold whatever the data: partitions, row counts, round trips,
and the log parser against a plain-Python reading of the same lines."""

from __future__ import annotations

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tagtrail.operators import city_day, enrich, matching, summary
from tagtrail.operators import attendees as att
from tagtrail.plans.inputs import AudienceData
from tagtrail.sources import logs
from tests.compare import spark_rows


def test_every_line_parsed_or_rejected_once(spark, odd_dir):
    d = AudienceData(spark, odd_dir)
    keys = ["log_file", "line_no"]
    parsed = spark_rows(logs.parsed_logs(d.bid_log).select(*keys))
    rejected = spark_rows(logs.log_rejects(d.bid_log).select(*keys))
    assert Counter(parsed + rejected) == Counter(spark_rows(d.bid_log.select(*keys)))


def test_enrichment_keeps_rows(spark, odd_dir):
    d = AudienceData(spark, odd_dir)
    assert d.enriched().count() == d.parsed.count()
    assert d.keys.agg(F.sum("lines")).first()[0] == d.parsed.count()


def test_repartitioning_changes_nothing(spark, small_dir):
    d = AudienceData(spark, small_dir)
    base = spark_rows(city_day.city_day_tags(d.keys))
    shuffled = d.bid_log.repartition(7, "line_no")
    keys = enrich.enriched_key_counts(enrich.log_key_counts(logs.parsed_logs(shuffled)),
                                      d.tag_dict, d.city_dict)
    assert Counter(spark_rows(city_day.city_day_tags(keys))) == Counter(base)


def test_nest_then_flatten_is_identity(spark, small_dir):
    d = AudienceData(spark, small_dir)
    flat = matching.flatten_events(matching.events_by_tag(d.tags, d.matched))
    assert Counter(spark_rows(flat)) == Counter(spark_rows(d.matched))
    people = att.flatten_attendees(att.attendees_by_event(d.matched, d.attended))
    assert Counter(spark_rows(people)) == Counter(spark_rows(att.tag_attendance(d.matched, d.attended)))


def test_word_counts_equal_counting_merged_text(spark, small_dir):
    d = AudienceData(spark, small_dir)
    merged = summary.merged_descriptions(d.matched).select(
        "tag", "city", "day", F.explode(F.regexp_extract_all("description", F.lit("[A-Za-z0-9_]+"), 0)).alias("w"))
    from_text = (merged.where(~F.col("w").rlike("^[0-9]+$") & ~F.col("w").isin(list("a and for to the you in".split())))
                 .groupBy("tag", "city", "day", F.lower("w").alias("word")).count())
    direct = summary.word_counts(d.matched, d.per_event_words)
    assert Counter(spark_rows(direct)) == Counter(spark_rows(from_text.select("tag", "city", "day", "word", "count")))


_WS = " \t\n\x0b\x0c\r"
token = st.one_of(
    st.text(alphabet=st.sampled_from(list("ab01+-_.é")), min_size=1, max_size=4),
    st.sampled_from(["null", "0000123", "-7", "99999999999", "20230605002356189", "2023-06"]),
)
gap = st.text(alphabet=st.sampled_from(list(_WS)), min_size=1, max_size=3)


@st.composite
def line(draw):
    parts = draw(st.lists(token, min_size=0, max_size=22))
    seps = [draw(gap) for _ in parts]
    lead = draw(st.sampled_from(["", " ", "\t"]))
    tail = draw(st.sampled_from(["", "\t", " \t"]))
    return lead + "".join(p + s for p, s in zip(parts, seps)).rstrip(_WS) + tail


def python_parse(value: str):
    """The parse rule written directly in Python."""
    tokens = re.split(r"[ \t\n\x0b\x0c\r]+", re.sub(r"[ \t\n\x0b\x0c\r]+\Z", "", value))

    def as_int(t, bits):
        if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        v = int(t)
        return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None

    if len(tokens) < 15:
        return "too_few_tokens", None, None, None
    day = tokens[1][:8] if len(tokens[1]) >= 8 else None
    if day is None:
        return "bad_day", None, None, None
    city, tags = as_int(tokens[-15], 32), as_int(tokens[-2], 64)
    if city is None:
        return "bad_city_id", day, None, tags
    if tags is None:
        return "bad_tags_id", day, city, None
    return None, day, city, tags


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line(), min_size=1, max_size=40))
def test_log_parser_matches_python_reading(spark, values):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "log_file string, line_no bigint, value string")
    got = {r.line_no: (r.reason, r.day if r.reason is None else None, r.city_id if r.reason is None else None,
                       r.tags_id if r.reason is None else None)
           for r in logs.classify_log_lines(df).collect()}
    for i, v in enumerate(values):
        reason, day, city, tags = python_parse(v)
        want = (reason, day, city, tags) if reason is None else (reason, None, None, None)
        assert got[i] == want, repr(v)
