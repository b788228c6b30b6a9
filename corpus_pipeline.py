"""From raw documents to training pieces, in four stages.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame;
``run`` writes every stage's rows before the next one reads them.  All but the
last stage keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.mixing import mix_sources
from tagtrail.llm.near_copies import link_near_copies
from tagtrail.llm.pieces import encode_pieces
from tagtrail.llm.toxicity import learn_stems, score_toxicity
from tagtrail.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic; null texts and texts without words stay."""
    stems = learn_stems(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), F.lit(True))
    return docs.where(score_toxicity(F.col("text"), stems) < 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each class of near copies.

    Of rows that repeat both doc_id and text one stays.  Null and empty texts
    are copies of nothing and stay.
    """
    others = link_near_copies(docs).where("doc_id <> class_id").select(F.col("doc_id").alias("_copy")).distinct()
    kept = docs.join(others, F.col("doc_id") == F.col("_copy"), "left_anti")
    # Ids are hardly ever repeated, so only the rows concerned are compared with their texts.
    again = materialize(docs.groupBy(F.col("doc_id").alias("_again")).count().where("count > 1").select("_again"))
    if again.isEmpty():
        return kept
    same_id = F.col("doc_id").eqNullSafe(F.col("_again"))
    return kept.join(again, same_id, "left_anti").unionByName(
        kept.join(again, same_id, "left_semi").dropDuplicates(["doc_id", "text"]))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document once, then half as many words again by source weight.

    Documents that the mix takes twice come out as two equal rows.
    """
    times = (mix_sources(docs, share=1.5, most=2, whole_epochs=1)
             .groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_times")))
    # A merge join at any size, as both sides grow with the corpus.
    repeated = docs.join(times.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")))
    # Sources without words have no budget, but nothing is lost with them.
    return repeated.withColumn("_nth", F.explode(F.sequence(F.lit(1), F.greatest("_times", F.lit(1))))).select(docs.columns)


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Subword pieces of every text, in place of the text.

    A null text has null pieces, an empty one none; repeated rows stay.
    """
    coded = docs.withColumn("_coded", encode_pieces(F.col("text")))
    return coded.select("doc_id", "lang", "source", F.col("_coded.pieces").alias("pieces"),
                        F.col("_coded.exact").alias("exact"))


STAGES = [("toxicity", drop_toxic), ("near copies", keep_one_copy), ("source mix", mix), ("pieces", to_pieces)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
