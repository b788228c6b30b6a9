"""Every version of an event that search pages reported, stored and kept current.

Pages may arrive in any order and more than once.  Only the events of newly
arrived pages get their versions worked out again, from their stored reports,
so a page that arrives late also corrects versions stored before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tagtrail.operators.catalog import EVENT_FIELDS
from tagtrail.session import materialize, temporary_tables
from tagtrail.sources.replies import decode_search_replies
from tagtrail.streaming.common import BATCH_COL, next_batch_id, read_batches, write_batch

_FIELDS = [
    StructField("name", StringType()),
    StructField("description", StringType()),
    StructField("attending_count", LongType()),
    StructField("place_city", StringType()),
    StructField("start_time", TimestampType()),
]
REPORTS = StructType([
    StructField("event_id", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("page_id", StringType()),
    StructField("pos", IntegerType()),
    *_FIELDS,
])
VERSIONS = StructType([
    StructField("event_id", StringType()),
    StructField("version", IntegerType()),
    StructField("valid_from", TimestampType()),
    StructField("valid_to", TimestampType()),
    *_FIELDS,
    StructField("attending_change", LongType()),
])


def one_report_a_time(reports: DataFrame) -> DataFrame:
    """Of an event's reports fetched at the same time, the one with the greatest page_id, then the smallest pos."""
    values = [c for c in reports.columns if c not in ("event_id", "fetched_at")]
    best = F.max_by(F.struct(*values), F.struct("page_id", -F.col("pos")))
    return reports.groupBy("event_id", "fetched_at").agg(best.alias("_r")).select("event_id", "fetched_at", "_r.*").select(
        reports.columns)


def event_versions(reports: DataFrame) -> DataFrame:
    """The versions of every event, from one report per event and time.

    Successive reports with the same fields are one version, valid from its
    first report until the next version.  ``attending_change`` compares with the
    version before.  All steps share one sort by event and time, which spills
    to disk when an event has very many reports.
    """
    by_time = Window.partitionBy("event_id").orderBy("fetched_at")
    fields = F.struct(*EVENT_FIELDS)
    changed = reports.withColumn("_new", ~fields.eqNullSafe(F.lag(fields).over(by_time))).where("_new")
    return changed.select(
        "event_id", F.row_number().over(by_time).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(by_time).alias("valid_to"), *EVENT_FIELDS,
        (F.col("attending_count") - F.lag("attending_count").over(by_time)).alias("attending_change"))


def _last_written(rows: DataFrame) -> DataFrame:
    """The rows of the last batch that holds an event, for every event."""
    last = rows.groupBy("event_id").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return rows.join(last, ["event_id", BATCH_COL], "left_semi").select(rows.columns)


class EventHistory:
    """The reports and versions stored in ``folder``, opened again by naming it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.reports, self.versions = spark, f"{folder}/reports", f"{folder}/versions"

    def update(self, pages: DataFrame) -> None:
        """Take up search pages; pages taken up before change nothing."""
        with temporary_tables(self.spark):
            arrived = materialize(one_report_a_time(decode_search_replies(pages).select(REPORTS.names)))
            write_batch(arrived, self.reports, next_batch_id(self.spark, self.reports), fold=one_report_a_time)
            theirs = read_batches(self.spark, self.reports, REPORTS).join(
                arrived.select("event_id").distinct(), "event_id", "left_semi")
            fresh = event_versions(one_report_a_time(theirs.select(REPORTS.names)))
            write_batch(fresh, self.versions, next_batch_id(self.spark, self.versions), fold=_last_written)

    def rows(self) -> DataFrame:
        """event_id, version, valid_from, valid_to, the event's fields and attending_change."""
        return _last_written(read_batches(self.spark, self.versions, VERSIONS)).select(VERSIONS.names)
