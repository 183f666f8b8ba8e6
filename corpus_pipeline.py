"""Prepare a document collection for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps; the last
one returns their token ids and decoded texts.  Every stage's result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlens.llm.bpe import encode_texts
from meterlens.llm.decontamination import drop_contaminated
from meterlens.llm.exact_dedup import drop_exact_duplicates
from meterlens.llm.near_duplicates import drop_near_duplicates
from meterlens.llm.queries import table, tokenizer_path
from meterlens.llm.toxicity import drop_toxic, fit_toxicity
from meterlens.session import fresh_path


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones finds toxic."""
    return drop_toxic(docs, fit_toxicity(docs, labels=table(spark, tables_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first of all documents with equal text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark text."""
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    return encode_texts(docs, tokenizer_path(), decode=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("benchmark texts", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
