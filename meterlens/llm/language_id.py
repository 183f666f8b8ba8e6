"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  For each bit, a classifier on hashed byte n-grams says
which of two sets of languages a text looks like.  Decoding takes the codeword that the
classifiers contradict least: each bit is weighted by a logistic loss of its margin, so unsure
classifiers hardly count and single wrong ones are outvoted.

The classifiers are log ratios of n-gram frequencies.  Spark counts n-grams of all training
texts, and only the summed table, of fixed size per language, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.words import mix, slices

BUCKETS = 1 << 15
GRAMS = (2, 3, 4)
PART = 1 << 10  # buckets per row of counts
SURE = 0.9  # texts with a lower score are ambiguous
DEPENDENCE = 6.0  # n-grams overlap, so that many of them say no more than one
NO_LANGUAGE = "und"


def codewords(n: int) -> np.ndarray:
    """A codeword of 1 and -1 for each of ``n`` languages.

    Up to six languages get every way to split them in two; more get rows of a Hadamard matrix,
    which differ in half of their bits.
    """
    if n <= 6:
        splits = [c for k in range(n - 1) for c in combinations(range(1, n), k)]
        return np.array([[1 if i == 0 or i in c else -1 for c in splits] for i in range(n)]).reshape(n, -1)
    order = 1 << (n - 1).bit_length()
    ones = np.bitwise_count(np.arange(n)[:, None] & np.arange(1, order))
    return 1 - 2 * (ones % 2).astype(int)


def _letters() -> np.ndarray:
    """Codes of bytes: letters without case, other bytes of UTF-8 letters, and one code for all else."""
    codes = np.zeros(256, np.uint64)
    codes[97:123] = codes[65:91] = np.arange(1, 27)
    codes[128:] = np.arange(27, 155)
    return codes


def gram_buckets(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a slice of texts, and the text each is from."""
    texts = pc.fill_null(part["text"].cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw is not None and len(texts) else np.zeros(0, np.uint8)
    codes, owner = _letters()[data], np.repeat(np.arange(len(texts)), np.diff(bounds))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0)  # one blank stands for a run of other bytes
    codes, owner = codes[keep], owner[keep]
    found, of, key = [], [], codes
    for n in range(2, max(GRAMS) + 1):
        key = key[:-1] * np.uint64(155) + codes[n - 1:]
        whole = owner[n - 1:] == owner[:len(key)]
        if n in GRAMS:
            found.append((mix(key[whole] + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64))
            of.append(owner[n - 1:][whole])
    return np.concatenate(found), np.concatenate(of)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of each language's n-grams in a partition, in rows of ``PART`` buckets."""
    sums: dict[str, np.ndarray] = {}
    for part in (p for b in batches for p in slices(b, "text")):
        buckets, owner = gram_buckets(part)
        names = np.array(part["lang"].to_pylist(), object)
        langs, of = np.unique(names, return_inverse=True)
        counts = np.bincount(of[owner] * BUCKETS + buckets, minlength=len(langs) * BUCKETS).reshape(len(langs), BUCKETS)
        for lang, c in zip(langs, counts):
            sums[lang] = sums.get(lang, 0) + c
    for lang, c in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * (BUCKETS // PART)), pa.array(np.arange(BUCKETS // PART, dtype=np.int32)),
                                          pa.array([x.astype(np.int64).tobytes() for x in c.reshape(-1, PART)])], names=["lang", "part", "counts"])


def _add(table: pa.Table) -> pa.Table:
    total = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64).reshape(-1, PART).sum(axis=0)
    return pa.table({"lang": table["lang"][:1], "part": table["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


@dataclass
class LanguageCodes:
    """Languages, their codewords, and for each bit the weights of all n-gram buckets."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def decode(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest codeword of each text and its share of certainty, from the sums of its n-grams' weights."""
        margins = sums / DEPENDENCE
        loss = np.stack([np.logaddexp(0, -margins * code).sum(axis=1) for code in self.codes], axis=1)
        # Each pair of languages is told apart by about half of the bits.
        near = np.exp(-(loss - loss.min(axis=1, keepdims=True)) * 2 / max(self.codes.shape[1], 1))
        return loss.argmin(axis=1), near.max(axis=1) / near.sum(axis=1)


def fit_languages(labelled: DataFrame) -> LanguageCodes | None:
    """Bit classifiers from all rows with ``text`` and ``lang``; None without any.

    The model grows with the number of languages, not with that of texts.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select(F.col("lang").cast("string"), F.col("text").cast("string"))
    schema = "lang string, part int, counts binary"
    sums = rows.mapInArrow(_count, schema).groupBy("lang", "part").applyInArrow(_add, schema).toPandas()
    if sums.empty:
        return None
    languages = sorted(set(sums["lang"]))
    counts = np.zeros((len(languages), BUCKETS))
    for lang, part, c in sums.itertuples(index=False):
        counts[languages.index(lang), part * PART:(part + 1) * PART] = np.frombuffer(c, np.int64)
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    side = lambda bit, sign: np.log(shares[codes[:, bit] == sign].mean(axis=0))
    weights = [side(b, 1) - side(b, -1) for b in range(codes.shape[1])]
    return LanguageCodes(languages, codes, np.array(weights, np.float32).reshape(-1, BUCKETS))


def identify(docs: DataFrame, model: LanguageCodes | None) -> DataFrame:
    """Per row: ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` (a score below ``SURE``).

    Whole texts are read.  Null texts, texts without a letter, and all texts without a model are
    ``und`` with score 0, and ambiguous.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for part in (p for b in batches for p in slices(b, "text")):
            found = np.full(len(part), NO_LANGUAGE, object)
            score = np.zeros(len(part))
            if model:
                buckets, owner = gram_buckets(part)
                keys, counts = np.unique(owner * BUCKETS + buckets, return_counts=True)
                of, buckets = keys // BUCKETS, keys % BUCKETS
                sums = np.stack([np.bincount(of, w[buckets] * counts, len(part)) for w in model.weights], axis=1) if len(model.weights) else np.zeros((len(part), 0))
                best, sure = model.decode(sums)
                has_letter = part["has_letter"].to_numpy(zero_copy_only=False).astype(bool)
                found[has_letter] = np.array(model.languages, object)[best[has_letter]]
                score[has_letter] = sure[has_letter]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(found, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double").withColumn("ambiguous", F.col("score") < SURE)
