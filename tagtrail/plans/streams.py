"""Streaming and incremental queries over the stored inputs in ``data_dir``.

Each function starts its streams over the input files with a fresh job
folder under the checkpoint folder, processes everything present
(available-now trigger), and returns the maintained table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtrail.plans.incremental import merge_log_batch, stored_city_day_tags
from tagtrail.plans.inputs import AudienceData
from tagtrail.schemas import ATTENDEE_REPLIES, BID_LOG, SEARCH_REPLIES
from tagtrail.streaming import events as ev
from tagtrail.streaming import logs as lg
from tagtrail.streaming.event_history import EventHistory
from tagtrail.streaming.common import await_all, new_job_folder, read_stream


def _table_stream(spark: SparkSession, data_dir: str, schema: StructType, name: str) -> DataFrame:
    """A stream of a stored table, be it one file or a folder of part files.

    A stream takes a single file only by a pattern, hence the brackets.
    """
    return read_stream(spark, f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet", schema)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_stream(spark, data_dir, BID_LOG, "bid_log")


def _search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_stream(spark, data_dir, SEARCH_REPLIES, "search_replies")


def _attendee_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table_stream(spark, data_dir, ATTENDEE_REPLIES, "attendee_replies")


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    d = AudienceData(spark, data_dir)
    folder = new_job_folder(spark, "log-ingest")
    await_all([lg.ingest_logs(_lines(spark, data_dir), d.tag_dict, d.city_dict, folder)])
    return lg.ingested_logs(spark, folder)


def stream_unique_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    d = AudienceData(spark, data_dir)
    folder = new_job_folder(spark, "unique-tags")
    await_all([lg.unique_tags_stream(_lines(spark, data_dir), d.tag_dict, folder)])
    return lg.streamed_tags(spark, folder)


def stream_city_day_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    d = AudienceData(spark, data_dir)
    folder = new_job_folder(spark, "city-day-tags")
    await_all(lg.city_day_tags_stream(_lines(spark, data_dir), d.tag_dict, d.city_dict, folder))
    return lg.streamed_city_day_tags(spark, folder)


def stream_event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_job_folder(spark, "event-catalog")
    await_all(ev.event_catalog_stream(_search_pages(spark, data_dir), folder))
    return ev.streamed_catalog(spark, folder)


def event_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """word, event_id, occurrences: the word index after all search pages have arrived."""
    folder = new_job_folder(spark, "event-words")
    queries, index = ev.event_words_job(spark, _search_pages(spark, data_dir), folder)
    await_all(queries)
    return index.entries()


def event_history(spark: SparkSession, data_dir: str, arrivals: int = 3) -> DataFrame:
    """Every version of every event after the search pages arrived in several groups, in any order."""
    pages = AudienceData(spark, data_dir).search_replies
    history = EventHistory(spark, new_job_folder(spark, "event-history"))
    for i in range(arrivals):
        history.update(pages.where(F.crc32("page_id") % arrivals == i))
    return history.rows()


def stream_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = new_job_folder(spark, "attendance")
    await_all(ev.attendance_stream(_attendee_pages(spark, data_dir), folder))
    return ev.streamed_attendance(spark, folder)


def stream_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = AudienceData(spark, data_dir)
    folder = new_job_folder(spark, "event-summary")
    queries, report = ev.event_summary_job(
        spark, _lines(spark, data_dir), d.tag_dict, _search_pages(spark, data_dir), folder)
    await_all(queries)
    return report.current()


def stream_frequent_attendees(spark: SparkSession, data_dir: str) -> DataFrame:
    d = AudienceData(spark, data_dir)
    folder = new_job_folder(spark, "frequent-attendees")
    queries, report = ev.frequent_attendees_job(
        spark, _lines(spark, data_dir), d.tag_dict, _search_pages(spark, data_dir),
        _attendee_pages(spark, data_dir), folder)
    await_all(queries)
    return report.current()


def incremental_city_day_tags(spark: SparkSession, data_dir: str, arrivals: int = 6) -> DataFrame:
    """The city-day table after the log files arrived in several groups, in any
    order, so that late lines of earlier days meet groups that exist already.

    A merge looks up the dictionaries and the stored table, so their number
    must not grow with the number of files."""
    d = AudienceData(spark, data_dir)
    folder = new_job_folder(spark, "incremental-city-day-tags")
    for i in range(arrivals):
        merge_log_batch(spark, d.bid_log.where(F.crc32("log_file") % arrivals == i), d.tag_dict, d.city_dict, folder)
    return stored_city_day_tags(spark, folder)
