"""One function of (spark, data_dir) per job: an operator over its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.content_sort import mark_copies
from tagtrail.llm.licences import known_licences, scan_licences
from tagtrail.llm.lm_scoring import score_texts
from tagtrail.llm.merkle import fingerprint_edits
from tagtrail.llm.mixing import mix_sources
from tagtrail.llm.near_copies import link_near_copies
from tagtrail.llm.pieces import encode_pieces
from tagtrail.llm.ranked_search import index_documents, search
from tagtrail.llm.resampling import resample
from tagtrail.llm.sharding import shard_documents
from tagtrail.llm.toxicity import learn_stems, score_toxicity
from tagtrail.llm.url_filter import judge_urls
from tagtrail.llm.vector_search import top_k

#: Hosts and paths to allow or block.
URL_RULES = """
    VALUES ('com/', 'allow'), ('example.com/en/', 'block'), ('www.example.com/en/', 'allow'),
           ('net/es/', 'block'), ('net/fr/', 'block') AS rules(rule, verdict)"""


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of the url rules on every page."""
    return judge_urls(_table(spark, data_dir, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half epochs takes from every document."""
    return mix_sources(_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best-scoring vectors of every twentieth embedding."""
    return top_k(_table(spark, data_dir, "embeddings"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """24 shards of equally many documents, copies side by side."""
    return shard_documents(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "copies")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licence that each document is, and those it names."""
    return scan_licences(_table(spark, data_dir, "documents"), known_licences(spark))


def text_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword pieces of every document, and whether they decode to its text."""
    coded = _table(spark, data_dir, "documents").select("doc_id", encode_pieces(F.col("text")).alias("_coded"))
    return coded.select("doc_id", "_coded.pieces", F.size("_coded.pieces").alias("n_pieces"), "_coded.exact")


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited copy of it."""
    return fingerprint_edits(_table(spark, data_dir, "documents"))


def _one_in(n: int) -> Column:
    """A lasting choice of one document in n by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n == 0, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one in five stays out of the learning."""
    docs, labels = (_table(spark, data_dir, name) for name in ("documents", "labels"))
    held_out = _one_in(5)
    stems = learn_stems(docs, labels, ~held_out)
    return (docs.select("doc_id", held_out.alias("held_out"), score_toxicity(F.col("text"), stems).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return link_near_copies(_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model and word-count scores; one document in ten stays out of training."""
    return score_texts(_table(spark, data_dir, "documents"), _one_in(10))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row that stays of every group of equal texts, for all documents."""
    return mark_copies(_table(spark, data_dir, "documents"), keep="largest")


def resembling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    return resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark text."""
    index, documents = index_documents(_table(spark, data_dir, "documents"))
    return search(index, documents, _table(spark, data_dir, "benchmark"))
