"""Parsing the tag dictionary and the city dictionary text files.

Both files are small and keep their size as the logs grow, so the parsed
dictionaries are broadcast lookup tables (after a measured size check).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.text import field_at, parse_id, split_fields, split_tags


def drop_header(lines: DataFrame) -> DataFrame:
    """Remove every line equal to the header, the line with the smallest
    line_no.  The header is one row, so the anti join is a broadcast."""
    header = lines.agg(F.min_by("value", "line_no").alias("_header"))
    return lines.join(F.broadcast(header), F.col("value") == F.col("_header"), "left_anti")


def _classify(lines: DataFrame, id_kind: str, tokens: Column) -> DataFrame:
    first = field_at(F.col("_tokens"), 1)
    return (
        drop_header(lines)
        .select("line_no", "value", tokens.alias("_tokens"))
        .select(
            "line_no",
            "value",
            "_tokens",
            parse_id(first, id_kind).alias("id"),
        )
        .withColumn(
            "reason",
            F.when(F.size("_tokens") < 2, F.lit("too_few_tokens"))
            .when(F.col("id").isNull(), F.lit("bad_id")),
        )
    )


def classify_keyword_lines(keyword_file: DataFrame) -> DataFrame:
    """Every non-header line of the tag dictionary with its parse.

    Columns: line_no, value, tags_id (null when rejected), tags, reason
    (null when accepted, else 'too_few_tokens' or 'bad_id').
    """
    c = _classify(keyword_file, "bigint", split_fields(F.col("value")))
    return c.select(
        "line_no",
        "value",
        F.col("id").alias("tags_id"),
        split_tags(field_at(F.col("_tokens"), 2)).alias("tags"),
        "reason",
    )


def classify_city_lines(city_file: DataFrame, whole_names: bool = False) -> DataFrame:
    """Every non-header line of the city dictionary with its parse.

    Columns: line_no, value, city_id, city (token 2 verbatim), reason.  With
    ``whole_names`` only tabs part the tokens, so a name keeps all its words.
    """
    value = F.col("value")
    c = _classify(city_file, "int", F.split(value, "\t") if whole_names else split_fields(value))
    return c.select(
        "line_no",
        "value",
        F.col("id").alias("city_id"),
        field_at(F.col("_tokens"), 2).alias("city"),
        "reason",
    )


def last_per_key(df: DataFrame, key: str, value: str, order: str = "line_no") -> DataFrame:
    """One row per key holding the value of its row with the largest order."""
    return df.groupBy(key).agg(F.max_by(value, order).alias(value))


def keyword_dictionary(keyword_file: DataFrame) -> DataFrame:
    """tags_id bigint, tags array<string>: one tag list per id, the accepted
    line with the largest line_no winning."""
    accepted = classify_keyword_lines(keyword_file).where(F.col("reason").isNull())
    return last_per_key(accepted, "tags_id", "tags")


def city_dictionary(city_file: DataFrame, whole_names: bool = False) -> DataFrame:
    """city_id int, city string: one name per id, the last accepted line winning."""
    accepted = classify_city_lines(city_file, whole_names).where(F.col("reason").isNull())
    return last_per_key(accepted, "city_id", "city")


def dictionary_rejects(keyword_file: DataFrame, city_file: DataFrame) -> DataFrame:
    """Lines of either dictionary that cannot be parsed, with the reason."""
    cols = ["dictionary", "line_no", "value", "reason"]
    kw = classify_keyword_lines(keyword_file).where(F.col("reason").isNotNull()) \
        .withColumn("dictionary", F.lit("keyword")).select(*cols)
    ct = classify_city_lines(city_file).where(F.col("reason").isNotNull()) \
        .withColumn("dictionary", F.lit("city")).select(*cols)
    return kw.unionByName(ct)


def dictionary_conflicts(keyword_file: DataFrame, city_file: DataFrame) -> DataFrame:
    """Ids defined on two or more accepted lines: how many lines, how many
    distinct parsed values, and the line that wins."""
    kw = classify_keyword_lines(keyword_file).where(F.col("reason").isNull()).select(
        F.lit("keyword").alias("dictionary"), F.col("tags_id").alias("id"),
        F.to_json("tags").alias("parsed"), "line_no")
    ct = classify_city_lines(city_file).where(F.col("reason").isNull()).select(
        F.lit("city").alias("dictionary"), F.col("city_id").cast("bigint").alias("id"),
        F.col("city").alias("parsed"), "line_no")
    return (
        kw.unionByName(ct)
        .groupBy("dictionary", "id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("parsed").alias("distinct_values"),
            F.max("line_no").alias("kept_line_no"),
        )
        .where(F.col("lines") >= 2)
    )
