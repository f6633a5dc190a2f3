"""The operations of this package over a folder of tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import (bpe, contamination, filter_audit, line_dedup, lm_scoring, message_grades, ngram_join, personal_data, quality,
                           source_audit, toxicity, vector_search)
from clientele.sources.tables import table_path

#: Scores from which on a document is kept as good.
GOOD = 0.7
#: Neighbours returned for each query vector.
NEIGHBOURS = 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def language_model_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more usual each document is among those labelled good than among all."""
    labels = _table(spark, tables_dir, "labels")
    return lm_scoring.cross_entropy_difference(_table(spark, tables_dir, "documents"), labels.where("quality = 1 AND toxic = 0"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document. A quarter of the labels is held out, to measure the model on."""
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.train(documents, labels.where(~held_out).select("doc_id", F.col("quality").cast("int").alias("label")))
    scored = quality.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = _table(spark, tables_dir, "documents")
    return toxicity.score(documents, _toxicity_model(spark, documents, tables_dir))


def _toxicity_model(spark: SparkSession, documents: DataFrame, tables_dir: str) -> toxicity.SeverityModel:
    return toxicity.train(documents, _table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").cast("int").alias("label")))


def abusive_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How abusive every customer message is. A fifth of the readers' grades is held out, to measure the model on."""
    return message_grades.grade_messages(_table(spark, tables_dir, "customer_messages"), F.col("message_id") % 5 == 0)


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines that spread over many sites."""
    return line_dedup.without_boilerplate(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, tables_dir, "documents"))


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as tokens and back."""
    return bpe.token_report(_table(spark, tables_dir, "documents"), tokenizer_path())


def tokenizer_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of equal documents, their links to near copies, and the groups that these form."""
    return ngram_join.similar_documents(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination.contamination_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of each source lie from those of the other sources of its language."""
    return source_audit.source_divergence(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest other vectors of every twentieth one."""
    return vector_search.nearest_by_inner_product(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, NEIGHBOURS)


def text_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return filter_audit.text_filter_audit(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
