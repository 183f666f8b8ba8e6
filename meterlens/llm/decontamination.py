"""Find documents that contain benchmark texts, also in part or with some words replaced.

Spaced seeds: fixed masks over a run of words leave out some positions, so a run still
matches where only left-out words were replaced.  Hashes of the kept words of both
sides are joined.  Around each hit the benchmark text is laid over the document at the
hit's offset, and the overlap counts if enough words agree over the whole text or over
some stretch of it.

All work is done with DataFrame functions, on lower-case words without punctuation.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.session import fresh_path

SPAN = 8
# The positions whose words count; the other four may differ.  These 14 masks leave out every three positions of the
# span in one of them, and a text of eight or more words that agrees in 0.7 of them has a span with at most three others.
MASKS = [m for m in combinations(range(SPAN), 4) if m[0] ^ m[1] ^ m[2] ^ m[3] == 0]
LEAST_AGREEING = 0.7
LEAST_WORDS = 8
STRETCH = 24  # words of a benchmark text that are enough to give it away
UNCHANGED = 13  # words in a row that do so if none of them is replaced
MOST_BROADCAST_SEEDS = 1_000_000  # about 30 MB; more seeds are joined by a shuffle


def words_of(text: Column) -> Column:
    """Lower-case words without punctuation; none for a null or empty text."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), "")


def word_codes(text: Column) -> Column:
    """Hashes of the words of a text."""
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, key: str, at: str) -> DataFrame:
    """Every mask's hash at every position of ``codes``: ``key``, the position and ``seed``."""
    places = F.size("codes") - (SPAN - 1)
    shifted = [F.slice("codes", k + 1, places).alias(f"w{k}") for k in range(SPAN)]
    runs = texts.where(places > 0).select(key, F.posexplode(F.arrays_zip(*shifted)).alias(at, "run"))
    seeds = [F.xxhash64(F.lit(m), *[F.col(f"run.w{k}") for k in mask]) for m, mask in enumerate(MASKS)]
    return runs.select(key, at, F.explode(F.array(*seeds)).alias("seed"))


def _written(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def find_benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text",
                            least_agreeing: float = LEAST_AGREEING, least_words: int = LEAST_WORDS, stretch: int = STRETCH,
                            unchanged: int = UNCHANGED) -> DataFrame:
    """One row per document and benchmark item it contains: ``doc_id``, ``item_id``, ``n_agreeing``, ``n_words``, ``share``.

    ``n_words`` counts the item's words and ``n_agreeing`` those found at the same place of
    the best overlap.  An overlap counts if at least ``least_words`` words agree and they are a
    share of ``least_agreeing`` of the item, or of ``stretch`` words in a row of it, or if
    ``unchanged`` words in a row all agree.  Items of fewer than ``least_words`` words, null texts and rows without an id never match.
    """
    items = benchmark.select(F.col(item_column).cast("bigint").alias("item_id"), word_codes(benchmark[item_text_column]).alias("codes")
                             ).where(F.col("item_id").isNotNull() & (F.size("codes") >= least_words))
    texts = docs.where(docs[id_column].isNotNull()).select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].alias("text"))

    item_seeds = _written(_seeds(items, "item_id", "item_at"), "benchmark-seeds")
    if item_seeds.count() <= MOST_BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    doc_seeds = _seeds(texts.select("doc_id", word_codes(F.col("text")).alias("codes")), "doc_id", "doc_at")
    # Written, so that Spark knows how few documents are left to look at again.
    hits = _written(doc_seeds.join(item_seeds, "seed").select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift")).distinct(), "seed-hits")
    found = texts.join(hits.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", word_codes(F.col("text")).alias("doc_codes"))

    # Per hit, the document's words under the item: positions outside the document count as different.
    laid = (hits.join(found, "doc_id").join(items, "item_id")
            .select("doc_id", "item_id", F.size("codes").alias("n_words"), F.transform("codes", lambda c, i: F.coalesce(
                (c == F.get("doc_codes", i + F.col("shift"))).cast("int"), F.lit(0))).alias("agree")))
    total = lambda flags: F.aggregate(flags, F.lit(0), lambda x, y: x + y)
    width = F.least("n_words", F.lit(stretch))
    best = laid.select("doc_id", "item_id", "n_words", total(F.col("agree")).alias("n_agreeing"), width.alias("width"), F.array_max(F.transform(
        F.sequence(F.lit(1), F.col("n_words") - width + 1), lambda start: total(F.slice("agree", start, width)))).alias("densest"),
        F.array_join("agree", "").contains("1" * unchanged).alias("unchanged"))
    counts = (F.col("n_agreeing") >= least_agreeing * F.col("n_words")) | (F.col("densest") >= least_agreeing * F.col("width")) | F.col("unchanged")
    return (best.where(counts & (F.col("n_agreeing") >= least_words)).groupBy("doc_id", "item_id", "n_words")
            .agg(F.max("n_agreeing").alias("n_agreeing"))
            .select("doc_id", "item_id", "n_agreeing", "n_words", (F.col("n_agreeing") / F.col("n_words")).alias("share")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that contain no benchmark item."""
    found = find_benchmark_overlaps(docs, benchmark, id_column, text_column).select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(found, id_column, "left_anti").select(docs.columns)
