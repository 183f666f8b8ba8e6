"""Document-preparation jobs over a folder of input tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import bpe, decontamination, exact_dedup, language_id, language_model, phrases, quality, repeats, secrets, toxicity, warc
from meterlens.llm import near_duplicates as near_dup
from meterlens.session import fresh_path

WORD_BPE = "word_bpe_49k.json"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = WORD_BPE) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every group of documents with equal text."""
    found = exact_dedup.exact_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC files and list the records read back from them."""
    folder = warc.archive_folder(spark)
    warc.write_warc(table(spark, tables_dir, "pages"), folder)
    return warc.read_warc(spark, folder).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their token ids and of the text decoded from them."""
    coded = bpe.encode_texts(table(spark, tables_dir, "documents"), tokenizer_path(), decode=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, and its number of links to different texts."""
    return near_dup.near_duplicate_classes(table(spark, tables_dir, "documents"))


def _fold(folds: int) -> Column:
    """Splits documents by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents; rows of fold 2 are held out of training."""
    docs, labels = table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs.where(_fold(4) != 2), labels=labels))
    return scored.select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "toxic")


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    kept = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain which benchmark texts, word for word or with some words replaced."""
    return decontamination.find_benchmark_overlaps(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents from their text and the record of their site; a site's sections are its languages."""
    docs = table(spark, tables_dir, "documents")
    return quality.score_quality(docs, quality.fit_classifier(docs, table(spark, tables_dir, "labels")), path=docs.lang)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probabilities of all documents; rows of fold 2 are held out of the counts."""
    docs = table(spark, tables_dir, "documents")
    scored = language_model.score_texts(docs, docs.where(_fold(7) != 2))
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possible secrets in all documents, each with the probability that it is one.

    Training labels come from the texts.  A value that has digits, is assigned to something and
    has a credential name near it is a secret; one with at most one of these signs is not.
    Candidates with two of them are unclear and have no label.
    The dictionary comes from the benchmark texts.  Secrets themselves are shown as digests.
    """
    found = secrets.find_candidates(table(spark, tables_dir, "documents"))
    pieces = table(spark, tables_dir, "benchmark").select(F.explode(secrets.dictionary_pieces(F.col("text"))).alias("piece"))
    path = fresh_path(spark, "candidates")
    secrets.add_features(found, pieces).write.parquet(path)
    found = spark.read.parquet(path)
    signs = F.col("named") + F.col("assigned") + (F.col("digits") > 0).cast("int")
    label = F.when(signs == 3, 1).when(signs <= 1, 0)
    judged = secrets.judge(found, secrets.fit_forest(found.withColumn("label", label)))
    return judged.select("doc_id", "position", F.sha2("candidate", 256).alias("candidate_sha256"), "score", "is_secret")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language, with the counts that make them so."""
    return phrases.collocations(phrases.frequent_phrases(table(spark, tables_dir, "documents")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; rows of fold 2 are held out of training."""
    docs = table(spark, tables_dir, "documents")
    found = language_id.identify(docs, language_id.fit_languages(docs.where(_fold(4) != 2)))
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")
