"""Data-quality reports over the bid log and the dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.session import materialize


def _repeated_values(bid_log: DataFrame) -> DataFrame:
    """value, log_file, lines, first_line_no of every value that may be on two
    or more lines.

    Counting 64-bit hashes first keeps the text of all other lines out of the
    shuffle.  A hash shared by different values only lets them through here.
    """
    key = F.xxhash64("value")
    twice = materialize(bid_log.groupBy(key.alias("_hash")).count().where("count > 1").select("_hash"))
    return (
        bid_log.join(twice, key == F.col("_hash"), "left_semi")
        .groupBy("value", "log_file")
        .agg(F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no"))
    )


def _by_value(repeated: DataFrame) -> DataFrame:
    """value, copies, files and its first copy in file order."""
    return repeated.groupBy("value").agg(
        F.sum("lines").alias("copies"),
        F.min(F.struct("log_file", "first_line_no")).alias("_first"),
        F.count(F.lit(1)).alias("files"),
    )


def log_quality_by_file(classified: DataFrame, bid_log: DataFrame,
                        tag_dict: DataFrame, city_dict: DataFrame) -> DataFrame:
    """Per log file: lines, accepted, rejected, unknown_city, unknown_tags and
    repeated (lines whose value already occurred earlier in file order).

    A file's repeated lines are its lines of repeated values minus the first
    copies it holds, so no per-line comparison is needed."""
    known_city = city_dict.select("city_id", F.lit(True).alias("_city_known"))
    known_tags = tag_dict.select("tags_id", F.lit(True).alias("_tags_known"))
    flagged = (
        classified.select("log_file", "city_id", "tags_id", F.col("reason").isNull().alias("_ok"))
        .join(known_city, "city_id", "left")
        .join(known_tags, "tags_id", "left")
    )
    ok = F.col("_ok")
    per_file = flagged.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, 1)).alias("accepted"),
        F.count(F.when(~ok, 1)).alias("rejected"),
        F.count(F.when(ok & F.col("_city_known").isNull(), 1)).alias("unknown_city"),
        F.count(F.when(ok & F.col("_tags_known").isNull(), 1)).alias("unknown_tags"),
    )
    repeated = _repeated_values(bid_log.select("log_file", "line_no", "value"))
    firsts = _by_value(repeated).select("_first.log_file", F.lit(-1).cast("bigint").alias("lines"))
    later = (repeated.select("log_file", "lines").unionByName(firsts)
             .groupBy("log_file").agg(F.sum("lines").alias("_repeated")))
    return (
        per_file.join(later, "log_file", "left")
        .select(
            "log_file", "lines", "accepted", "rejected", "unknown_city", "unknown_tags",
            F.coalesce(F.col("_repeated"), F.lit(0)).alias("repeated"),
        )
    )


def repeated_log_lines(bid_log: DataFrame) -> DataFrame:
    """Values held by two or more lines: copies, first copy and file count."""
    return (
        _by_value(_repeated_values(bid_log.select("log_file", "line_no", "value")))
        .where(F.col("copies") >= 2)
        .select("value", "copies", F.col("_first.log_file").alias("first_file"),
                F.col("_first.first_line_no").alias("first_line_no"), "files")
    )


def unmatched_dictionary_keys(key_counts: DataFrame, tag_dict: DataFrame,
                              city_dict: DataFrame) -> DataFrame:
    """kind, id, log_lines, days for ids used by accepted lines but missing
    from their dictionary."""
    def missing(kind: str, key: str, dictionary: DataFrame) -> DataFrame:
        ids = dictionary.select(key)
        return (
            key_counts.join(ids, key, "left_anti")
            .groupBy(key)
            .agg(F.sum("lines").alias("log_lines"), F.count_distinct("day").alias("days"))
            .select(F.lit(kind).alias("kind"), F.col(key).cast("bigint").alias("id"),
                    "log_lines", "days")
        )
    return missing("city", "city_id", city_dict).unionByName(missing("tags", "tags_id", tag_dict))


def unused_dictionary_entries(key_counts: DataFrame, tag_dict: DataFrame,
                              city_dict: DataFrame) -> DataFrame:
    """dictionary, id, value for entries no accepted line refers to."""
    used_tags = key_counts.select("tags_id").distinct()
    used_cities = key_counts.select("city_id").distinct()
    kw = tag_dict.join(used_tags, "tags_id", "left_anti").select(
        F.lit("keyword").alias("dictionary"), F.col("tags_id").alias("id"),
        F.array_join("tags", ",").alias("value"))
    ct = city_dict.join(used_cities, "city_id", "left_anti").select(
        F.lit("city").alias("dictionary"), F.col("city_id").cast("bigint").alias("id"),
        F.col("city").alias("value"))
    return kw.unionByName(ct)
