"""Text reports: numbered lines (line_no, value), written as text files.

Line numbers are global positions computed by ordering.with_offsets, so no
report is assembled in one task or on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.operators.ordering import with_offsets

UNIQUE_TAGS_HEADING = "Unique tags: "


def city_tags_report(city_day_tags: DataFrame) -> DataFrame:
    """One block per (city, day): '####_<city>_<day>' then 'Tag : <tag>' per
    tag.  Groups ordered by city (null first, printed 'null'), then day."""
    order = [F.asc_nulls_first("city"), F.asc("day")]
    placed = with_offsets(city_day_tags, order, weight=F.size("tags") + 1)
    heading = F.concat(F.lit("####_"), F.coalesce("city", F.lit("null")), F.lit("_"), F.col("day"))
    lines = F.concat(
        F.array(heading),
        F.transform("tags", lambda t: F.concat(F.lit("Tag : "), t)),
    )
    return placed.select(
        F.col("offset"), F.posexplode(lines).alias("pos", "value")
    ).select((F.col("offset") + F.col("pos") + 1).cast("bigint").alias("line_no"), "value")


def unique_tags_report(tags: DataFrame) -> DataFrame:
    """The heading 'Unique tags: ' then one tag per line, sorted."""
    placed = with_offsets(tags, [F.asc("tag")])
    body = placed.select((F.col("offset") + 2).cast("bigint").alias("line_no"), F.col("tag").alias("value"))
    spark = tags.sparkSession
    head = spark.createDataFrame([(1, UNIQUE_TAGS_HEADING)], "line_no bigint, value string")
    return head.unionByName(body)


def event_summary_line(summary: DataFrame) -> F.Column:
    """The labelled text line of one event summary row."""
    pairs = F.transform(
        "top_words", lambda x: F.concat(x["word"], F.lit(":"), x["count"].cast("string"), F.lit(" ")))
    return F.concat(
        F.lit("TAG : "), F.col("tag"),
        F.lit(",      CITY : "), F.col("city"),
        F.lit(",      DATE : "), F.col("day"),
        F.lit(",      ATTENDS : "), F.col("total_attending").cast("string"),
        F.lit(",        TOKEN_MAP : "), F.array_join(pairs, ""),
    )


def event_summary_report(summary: DataFrame) -> DataFrame:
    """One labelled line per summary row, ordered by tag, city, day."""
    placed = with_offsets(summary, [F.asc("tag"), F.asc("city"), F.asc("day")])
    return placed.select((F.col("offset") + 1).cast("bigint").alias("line_no"),
                         event_summary_line(placed).alias("value"))


def write_text_report(report: DataFrame, path: str) -> None:
    """Write a numbered report as text files in line order.

    The lines are range partitioned on line_no, so part files hold
    consecutive lines and their names sort in line order."""
    report.orderBy("line_no").select("value").write.mode("overwrite").text(path)
