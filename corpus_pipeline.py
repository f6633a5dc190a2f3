"""A training corpus from raw documents: filtered, without repeats and benchmark text, as token ids.

Each stage takes the documents that the one before it left and returns documents
again; the last returns token ids. Stages are written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm import bpe, contamination, line_dedup, ngram_join, toxicity
from clientele.llm.queries import tokenizer_path
from clientele.llm.tables import stored
from clientele.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic language, by a model of the ``labels`` table."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    model = toxicity.train(docs, labels.select("doc_id", F.col("toxic").cast("int").alias("label")))
    return toxicity.without_toxic(docs, model)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that many sites share."""
    cleaned = line_dedup.without_boilerplate(docs, keep=["lang", "source", "n_chars"])
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars.cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.one_of_each_group(docs).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages."""
    return contamination.without_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, packed token ``ids`` and ``n_tokens`` of every document."""
    return bpe.encode(docs, tokenizer_path()).withColumn("n_tokens", bpe.n_tokens(F.col("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
