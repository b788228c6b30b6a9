"""The whole program: raw inputs to the three reports in one run.

One run scans the bid log twice at most: once for the per-key line counts,
which every tag report and the tag set derive from, and once to write the
enriched log.  The matched (tag, event) pairs are written once and read by
both the event summary and the attendee ranking, so both see the same
events.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagtrail.operators import attendees as att
from tagtrail.operators import city_day, reports
from tagtrail.plans.inputs import AudienceData
from tagtrail.session import checkpoint_dir
from tagtrail.sources import dictionaries as dicts
from tagtrail.sources import logs, replies


def audience_run(spark: SparkSession, data_dir: str | AudienceData, out_dir: str,
                 strict: bool = False) -> DataFrame:
    """Write every output of a run under ``out_dir`` and return a manifest
    (output, path, rows).  ``data_dir`` is a folder of input tables or an
    AudienceData (for example one read from text files).

    Tables: enriched_logs, log_rejects, dictionary_rejects, bad_reply_pages,
    city_day_tags, event_summary, frequent_attendees.  Text reports:
    city_tags_report, unique_tags_report, event_summary_report and
    attendee_report (as a table).  With ``strict`` the run stops before
    writing anything when any input line is rejected.
    """
    d = data_dir if isinstance(data_dir, AudienceData) else AudienceData(spark, data_dir)
    if strict:
        d.check_no_rejects()
    out = out_dir.rstrip("/")
    written: list[tuple[str, str, str]] = []

    def table(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        written.append((name, path, "parquet"))
        return spark.read.parquet(path)

    def text(name: str, report: DataFrame) -> None:
        path = f"{out}/{name}"
        reports.write_text_report(report, path)
        written.append((name, path, "text"))

    table("log_rejects", logs.log_rejects(d.bid_log))
    table("dictionary_rejects", dicts.dictionary_rejects(d.keyword_file, d.city_file))
    table("enriched_logs", d.enriched())
    table("bad_reply_pages", replies.bad_reply_pages(d.search_replies, d.attendee_replies))

    # Tags per city and day, from the per-key counts (one pass over the log).
    d.share("key_counts")
    sets = table("city_day_tags", city_day.city_day_tags(d.keys))
    text("city_tags_report", reports.city_tags_report(sets))
    text("unique_tags_report", reports.unique_tags_report(d.tags))

    # One set of matched events for the summary and the ranking.
    table("tag_events", d.share("matched"))
    summary = table("event_summary", d.summary)
    text("event_summary_report", reports.event_summary_report(summary))
    top = table("frequent_attendees", att.frequent_attendees(d.counts))
    table("attendee_report", att.attendee_report(top))

    manifest = [(name, path, spark.read.format(kind).load(path).count()) for name, path, kind in written]
    return spark.createDataFrame(manifest, "output string, path string, rows bigint")


def audience_run_in_checkpoint_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """audience_run writing into a fresh folder under the checkpoint folder."""
    out = f"{checkpoint_dir(spark).rstrip('/')}/runs/{uuid.uuid4().hex}"
    return audience_run(spark, data_dir, out)


def ingest_enriched_logs(spark: SparkSession, data_dir: str, out_dir: str, strict: bool = False) -> DataFrame:
    """Write the enriched log table to ``<out_dir>/enriched_logs`` and the
    rejected log and dictionary lines next to it; return the written table.

    With ``strict`` nothing is written when any line is rejected."""
    d = AudienceData(spark, data_dir)
    if strict:
        d.check_no_rejects()
    out = out_dir.rstrip("/")
    logs.log_rejects(d.bid_log).write.mode("overwrite").parquet(f"{out}/log_rejects")
    dicts.dictionary_rejects(d.keyword_file, d.city_file).write.mode("overwrite").parquet(
        f"{out}/dictionary_rejects")
    d.enriched().write.mode("overwrite").parquet(f"{out}/enriched_logs")
    return spark.read.parquet(f"{out}/enriched_logs")
