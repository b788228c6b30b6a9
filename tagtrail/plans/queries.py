"""One function per query, each taking (spark, data_dir) and returning a lazy
DataFrame over the Parquet inputs in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrail.operators import attendees as att
from tagtrail.operators import audiences, city_day, enrich, matching, quality, reach, reports, summary
from tagtrail.plans.inputs import AudienceData
from tagtrail.session import materialize
from tagtrail.sources import dictionaries as dicts
from tagtrail.sources import logs, replies


def _data(spark: SparkSession, data_dir: str) -> AudienceData:
    return AudienceData(spark, data_dir)


# dictionaries and logs

def keyword_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).tag_dict


def city_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).city_dict


def dictionary_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return dicts.dictionary_rejects(d.keyword_file, d.city_file)


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return dicts.dictionary_conflicts(d.keyword_file, d.city_file)


def parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).parsed


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.log_rejects(_data(spark, data_dir).bid_log)


def enriched_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).enriched()


def log_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return quality.log_quality_by_file(d.classified_logs, d.bid_log, d.tag_dict, d.city_dict)


def unmatched_dictionary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return quality.unmatched_dictionary_keys(d.key_counts, d.tag_dict, d.city_dict)


def repeated_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_log_lines(_data(spark, data_dir).bid_log)


def unused_dictionary_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return quality.unused_dictionary_entries(d.key_counts, d.tag_dict, d.city_dict)


# tags per city and day

def city_day_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_day.city_day_tags(_data(spark, data_dir).keys)


def tag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_day.tag_occurrences(_data(spark, data_dir).enriched())


def unique_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).tags


def unique_tags_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.unique_tags_report(_data(spark, data_dir).tags)


def city_tags_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_tags_report(city_day.city_day_tags(_data(spark, data_dir).keys))


def city_day_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_day.city_day_tag_counts(_data(spark, data_dir).keys)


def tag_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_day.tag_day_counts(_data(spark, data_dir).keys)


def city_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_day.city_day_activity(_data(spark, data_dir).keys)


def approx_distinct_tags_by_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return city_day.approx_distinct_tags_by_city_day(_data(spark, data_dir).keys)


# reply pages and the event catalog

def decode_search_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).decoded_search


def decode_attendee_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).decoded_attendees


def bad_reply_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return replies.bad_reply_pages(d.search_replies, d.attendee_replies)


def reply_page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return replies.reply_page_gaps(d.search_replies, d.attendee_replies)


def event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).catalog


# matching

def tag_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).matched


def events_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return matching.events_by_tag(d.tags, d.matched)


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return matching.flatten_events(matching.events_by_tag(d.tags, d.matched))


def tag_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return matching.tag_match_counts(d.tags, d.matched)


def search_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return matching.search_match_audit(d.tags, d.decoded_search, d.matched)


def unknown_city_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.unknown_city_events(_data(spark, data_dir).matched)


# event summaries

def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).summary


def attendance_by_tag_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.attendance_by_tag_city_day(_data(spark, data_dir).matched)


def merged_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.merged_descriptions(_data(spark, data_dir).matched)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return summary.word_counts(d.matched, d.per_event_words)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return summary.top_words(summary.word_counts(d.matched, d.per_event_words))


def top_words_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return summary.top_words(summary.word_counts(d.matched, d.per_event_words_folded))


def unknown_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.unknown_city_summary(_data(spark, data_dir).summary)


def event_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.event_summary_report(_data(spark, data_dir).summary)


def top_words_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return summary.top_words_by_tag(d.matched, d.per_event_words)


def event_summary_from_search(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return summary.event_summary(d.service_matched, d.per_event_words)


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return summary.approx_top_words(d.matched, d.per_event_words)


# attendance

def attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).attended


def attendance_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return att.attendance_latest(d.decoded_attendees, d.attendee_pages)


def tag_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return att.tag_attendance(d.matched, d.attended)


def attendees_by_event(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return att.attendees_by_event(d.matched, d.attended)


def flatten_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return att.flatten_attendees(att.attendees_by_event(d.matched, d.attended))


def attendee_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _data(spark, data_dir).counts


def ranked_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.ranked_attendees(_data(spark, data_dir).counts)


def frequent_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.frequent_attendees(_data(spark, data_dir).counts)


def frequent_attendees_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return att.frequent_attendees(att.distinct_event_counts(d.matched, d.attended))


def attendee_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.attendee_report(att.frequent_attendees(_data(spark, data_dir).counts))


def attendance_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return att.attendance_gap(d.catalog, d.attended, d.attendee_replies)


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.namesakes(_data(spark, data_dir).attended)


def renamed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return att.renamed_users(_data(spark, data_dir).attended)


def pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return att.pending_lookups(d.tags, d.matched, d.search_status, d.attendee_status)


def distinct_attendees_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return att.distinct_attendees_by_tag(d.matched, d.attended)


def approx_distinct_attendees_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return att.approx_distinct_attendees_by_tag(d.matched, d.attended)


def audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different people that each tag's events draw in the week up to each day, estimated from daily summaries."""
    d = _data(spark, data_dir)
    return reach.rolling_reach(materialize(reach.daily_reach(d.matched, d.attended)))


def approx_frequent_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return att.approx_frequent_attendees(att.attendee_sketches(d.matched, d.attended, ["day"]))


def listed_attendance_by_tag_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    totals = summary.attendance_by_tag_city_day(d.matched)
    return att.listed_attendance_by_tag_city_day(d.matched, d.attended, totals)


# interests, places and people

def city_event_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    cities = dicts.city_dictionary(d.city_file, whole_names=True)
    return audiences.city_event_guide(enrich.enriched_key_counts(d.key_counts, d.tag_dict, cities), d.matched, d.catalog)


def similar_interests(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _data(spark, data_dir)
    return audiences.similar_interests(d.matched, d.attended)
