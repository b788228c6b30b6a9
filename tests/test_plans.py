"""Physical plan checks: no Python evaluation, no pairwise comparison in the
tag match, partial top-k for rankings, broadcast lookups and pushed filters."""

from __future__ import annotations

import pytest

from tagtrail.plans import queries as q

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["city_day_tags", "event_summary", "frequent_attendees", "enriched_logs",
                                  "tag_events", "log_quality_by_file", "ranked_attendees"])
def test_no_python_evaluation(spark, small_dir, name):
    text = plan(getattr(q, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_tag_match_is_an_equi_join(spark, small_dir):
    text = plan(q.tag_events(spark, small_dir))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text


def test_top_words_uses_partial_group_limit(spark, small_dir):
    assert "WindowGroupLimit" in plan(q.top_words(spark, small_dir))


def test_top_attendees_is_a_partial_top_n(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(q.frequent_attendees(spark, small_dir))


def test_enrichment_broadcasts_dictionaries(spark, small_dir):
    text = plan(q.enriched_logs(spark, small_dir))
    assert "BroadcastHashJoin [tags_id" in text and "BroadcastHashJoin [city_id" in text
    assert "SortMergeJoin" not in text and "ShuffledHashJoin" not in text


def test_log_line_split_once(spark, small_dir):
    assert plan(q.parsed_logs(spark, small_dir)).count("split(") == 1


def test_page_filter_reaches_scan(spark, small_dir):
    text = plan(q.decode_search_replies(spark, small_dir))
    assert "PushedFilters: [IsNotNull(http_status), EqualTo(http_status,200)]" in text
    assert text.count("from_json") == 2  # the page, then each listed event


def test_log_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(q.city_day_tags(spark, small_dir))
    assert "ReadSchema: struct<value:string>" in text or "ReadSchema: struct<log_file:string,line_no:bigint,value:string>" not in text
