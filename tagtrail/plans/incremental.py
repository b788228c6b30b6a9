"""Keeping stored tables current as new input lands: the city-day tag
table as log files arrive, and the event catalog as search pages arrive.

Each call merges one batch of log lines (any set of whole log files, in any
order) into a stored table.  Only the (city, day) groups the batch touches
are written, as changes; the files of a batch are recorded last, so a batch
whose files are already recorded is skipped and a batch cut short by a stop
is redone under the same number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tagtrail.operators import catalog as cat
from tagtrail.operators.city_day import city_day_tags, merge_city_day_tags
from tagtrail.operators.enrich import enriched_key_counts, log_key_counts
from tagtrail.sources.logs import classify_log_lines
from tagtrail.sources.replies import decode_search_replies
from tagtrail.streaming.common import current_rows, next_batch_id, read_batches, write_batch

GROUPS = StructType([
    StructField("city", StringType()), StructField("day", StringType()),
    StructField("tags", ArrayType(StringType())),
])
FILES = StructType([StructField("log_file", StringType())])


def stored_city_day_tags(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """The city-day tag table kept in ``folder``, optionally as it was before batch ``before``."""
    changes = read_batches(spark, f"{folder}/changes", GROUPS)
    if before is not None:
        changes = changes.where(F.col("batch_id") < before)
    return current_rows(changes, ["city", "day"])


def merge_log_batch(spark: SparkSession, lines: DataFrame, tag_dict: DataFrame,
                    city_dict: DataFrame, folder: str) -> int:
    """Merge the not yet recorded files of ``lines`` into the table in
    ``folder``; return the number of files merged."""
    recorded = read_batches(spark, f"{folder}/files", FILES)
    batch_id = next_batch_id(spark, f"{folder}/files")
    fresh = lines.join(recorded.select("log_file").distinct(), "log_file", "left_anti")
    files = fresh.select("log_file").distinct()
    n_files = files.count()
    if n_files == 0:
        return 0
    classified = classify_log_lines(fresh)
    accepted = classified.where(F.col("reason").isNull()).select(
        "log_file", "line_no", "day", "city_id", "tags_id")
    sets = city_day_tags(enriched_key_counts(log_key_counts(accepted), tag_dict, city_dict))
    stored = stored_city_day_tags(spark, folder, before=batch_id)
    write_batch(merge_city_day_tags(stored, sets), f"{folder}/changes", batch_id, ["city", "day"])
    write_batch(classified.where(F.col("reason").isNotNull())
                .select("log_file", "line_no", "value", "reason"), f"{folder}/rejects", batch_id)
    write_batch(files, f"{folder}/files", batch_id, ["log_file"])
    return n_files


VERSIONS = StructType([
    StructField("event_id", StringType()),
    StructField("name", StringType()),
    StructField("description", StringType()),
    StructField("attending_count", LongType()),
    StructField("place_city", StringType()),
    StructField("start_time", TimestampType()),
    StructField("fetched_at", TimestampType()),
    StructField("version", StructType([
        StructField("fetched_at", TimestampType()),
        StructField("page_id", StringType()),
        StructField("neg_pos", IntegerType()),
    ])),
])
PAIRS = StructType([StructField("event_id", StringType()), StructField("request_id", StringType())])


def _stored_versions(spark: SparkSession, folder: str) -> DataFrame:
    return current_rows(read_batches(spark, f"{folder}/versions", VERSIONS), ["event_id"])


def _stored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/pairs", PAIRS).drop("batch_id")


def merge_search_pages(spark: SparkSession, pages: DataFrame, folder: str) -> None:
    """Upsert the catalog stored in ``folder`` with a batch of search pages.

    Only events whose winning version changes and (event, request) pairs
    not seen before are written, so merging pages already merged writes
    nothing new and leaves the catalog unchanged."""
    stored = _stored_versions(spark, folder)
    stored_pairs = _stored_pairs(spark, folder)
    merged, pairs = cat.upsert_catalog(stored, stored_pairs, decode_search_replies(pages))
    changed = merged.join(stored.select("event_id", "version"), ["event_id", "version"], "left_anti")
    new_pairs = pairs.join(stored_pairs, ["event_id", "request_id"], "left_anti")
    batch_id = next_batch_id(spark, f"{folder}/versions")
    write_batch(new_pairs, f"{folder}/pairs", batch_id, ["event_id", "request_id"])
    write_batch(changed, f"{folder}/versions", batch_id, ["event_id"])


def stored_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog kept by merge_search_pages."""
    return cat.catalog_from_versions(_stored_versions(spark, folder).drop("version"),
                                     _stored_pairs(spark, folder))
