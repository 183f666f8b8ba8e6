"""Phrases that occur together more often than their parts explain, mined from a sample first.

A sample of the documents proposes frequent phrases.  One pass over all documents then counts,
exactly, the proposed phrases and their negative border: phrases not proposed whose shorter
parts all were (a single word has no such part, so all words are counted).  If a phrase of the
border turns out frequent, longer phrases with it have not been counted.  Further passes count
just these, until no frequent phrase is left that was not known to be so when its extensions
were due.

The proposed phrases are a bit table of fixed size, which is broadcast.  If it gets full, more
phrases are counted than need be, with the same result.  Counts are summed in shards by phrase
hash (64 bits), each slice of text sending its own sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlens.llm.words import distinct, mix, packed, slices, split_words
from meterlens.session import fresh_path

SAMPLE_SHARE = 4  # one document in so many
TABLE_BITS = 1 << 27
SHARD_BYTES = 8 << 20
TEXT_BYTES = 2 << 20  # of a slice of texts; more would need more memory per worker
UNKNOWN = "und"
_BREAKS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
_GAPS = _BREAKS | np.isin(np.arange(256), [ord(c) for c in " \t"])
_COUNTS = "shard int, size int, keys binary, counts binary"


class Phrases:
    """The phrases of each size that end at each word of a slice of texts."""

    def __init__(self, part: pa.RecordBatch):
        self.words = words = split_words(part["text"], lower=True, gaps=_GAPS)
        langs, of = np.unique(np.array(part["lang"].to_pylist(), object), return_inverse=True)
        self.langs, self.lang_of = langs, of[words.text_of]
        # A language's own key stands for its empty phrase, which occurs once per word.
        self.lang_keys = split_words(pa.array([f"={x}" for x in langs], pa.string()), gaps=np.zeros(256, bool)).hashes
        breaks = np.concatenate([[0], np.cumsum(_BREAKS[words.data])])
        self.follows = np.zeros(len(words.hashes), bool)
        self.follows[1:] = breaks[words.starts[1:]] == breaks[words.ends[:-1]]
        firsts = words.offsets[:-1]
        self.follows[firsts[firsts < len(self.follows)]] = False
        self.tokens = mix(words.hashes + self.lang_keys[self.lang_of] * np.uint64(3))

    def sizes(self, most: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size: the key of the phrase that ends at each word, and whether there is one."""
        keys, there = self.tokens, np.ones(len(self.tokens), bool)
        for size in range(1, most + 1):
            yield size, keys, there
            longer = np.zeros_like(keys)
            longer[1:] = mix(keys[:-1] * np.uint64(7) + self.tokens[1:])
            follows = self.follows.copy()
            follows[1:] &= there[:-1]
            keys, there = longer, follows


class Proposed:
    """A bit table of phrases by key; without bits, every phrase is proposed."""

    def __init__(self, bits: np.ndarray | None, n_shards: int):
        self.bits, self.n_shards = bits, n_shards

    def has(self, keys: np.ndarray) -> np.ndarray:
        if self.bits is None:
            return np.ones(len(keys), bool)
        place = places(keys, self.n_shards) + (keys % np.uint64(self.n_shards)) * np.uint64(segment_bits(self.n_shards))
        return self.bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def segment_bits(n_shards: int) -> int:
    """Each shard's part of the table, in whole bytes."""
    return max(TABLE_BITS // n_shards // 8, 1) * 8


def places(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return keys // np.uint64(n_shards) % np.uint64(segment_bits(n_shards))


def _counter(n_shards: int, most_words: int, now, before):
    """Counts phrases whose parts are in ``now`` but were not all in ``before`` (None: nothing was counted yet)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new, old = now.value, before.value if before else None
        for part in (p for b in batches for p in slices(b, "text", TEXT_BYTES)):
            phrases = Phrases(part)
            if old is None:
                yield _packed_counts(0, phrases.lang_keys, np.bincount(phrases.lang_of, minlength=len(phrases.langs)), n_shards)
            in_new = in_old = None
            for size, keys, there in phrases.sizes(most_words):
                if size == 1:
                    due = there if old is None else np.zeros(len(keys), bool)
                else:
                    due = there.copy()
                    due[1:] &= in_new[:-1] & in_new[1:]
                    if old is not None:
                        due[1:] &= ~(in_old[:-1] & in_old[1:])
                if due.any():
                    found, counts = np.unique(keys[due], return_counts=True)
                    yield _packed_counts(size, found, counts, n_shards)
                if size < most_words:
                    in_new = there & new.has(keys)
                    in_old = in_new if old is None else there & old.has(keys)

    return count


def _packed_counts(size: int, keys: np.ndarray, counts: np.ndarray, n_shards: int) -> pa.RecordBatch:
    shard = (keys % np.uint64(n_shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    bounds = np.append(cuts, len(keys))
    return pa.RecordBatch.from_arrays([pa.array(shard[order][cuts]), pa.array(np.full(len(cuts), size, np.int32)), packed(keys[order], bounds),
                                       packed(counts[order].astype(np.uint32), bounds)], names=["shard", "size", "keys", "counts"])


def _frequent(least: int):
    """Sums a shard's counts of each size and keeps those of at least ``least``."""
    def add(table: pa.Table) -> pa.Table:
        rows, sizes = [], table["size"].to_numpy()
        for size in np.unique(sizes):
            part = table.filter(pa.array(sizes == size))
            keys, inverse = np.unique(np.frombuffer(b"".join(part["keys"].to_pylist()), np.uint64), return_inverse=True)
            counts = np.bincount(inverse, np.frombuffer(b"".join(part["counts"].to_pylist()), np.uint32), len(keys)).astype(np.int64)
            often = counts >= least
            rows.append((table["shard"][0].as_py(), int(size), keys[often].tobytes(), counts[often].tobytes()))
        return pa.table({c: pa.array(v, t) for c, v, t in zip(("shard", "size", "keys", "counts"), zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))})

    return add


def _table_of(counts: DataFrame, n_shards: int, known: Proposed | None = None) -> tuple[Proposed, int]:
    """The table with all phrases in ``counts`` (and ``known`` ones), and how many of them it did not have before.

    Each shard builds its own part of the table, so what reaches the driver has the table's fixed size.
    """
    spark, n_bytes = counts.sparkSession, segment_bits(n_shards) // 8
    old = spark.sparkContext.broadcast(known)

    def build(table: pa.Table) -> pa.Table:
        shard, bits, added = table["shard"][0].as_py(), np.zeros(8 * n_bytes, bool), 0
        for keys in table["keys"].to_pylist():
            keys = np.frombuffer(keys, np.uint64)
            bits[places(keys, n_shards).astype(np.int64)] = True
            added += int((~old.value.has(keys)).sum()) if old.value else len(keys)
        return pa.table({"shard": pa.array([shard], pa.int32()), "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary()), "added": [added]})

    bits, added = np.zeros(n_shards * n_bytes, np.uint8) if known is None else known.bits.copy(), 0
    for row in counts.select("shard", "keys").groupBy("shard").applyInArrow(build, "shard int, bits binary, added bigint").collect():
        bits[row.shard * n_bytes:(row.shard + 1) * n_bytes] |= np.frombuffer(row.bits, np.uint8)
        added += row.added
    return Proposed(bits, n_shards), added


def frequent_phrases(docs: DataFrame, least: int = 10, most_words: int = 3, sample_share: int = SAMPLE_SHARE) -> DataFrame:
    """All phrases of up to ``most_words`` words that occur at least ``least`` times in their language.

    Reads ``lang`` (null counts as ``und``) and ``text`` (null counts as empty).  A-Z become a-z.
    ``. , ; : ! ?`` and line ends divide a text into pieces, blanks and tabs a piece into words.
    Returns ``lang``, ``phrase`` (joined by one blank), ``size`` in words and ``n``, its number of
    occurrences.  The empty phrase, of size 0, has the number of all words.
    ``sample_share`` affects the number of passes only, not the result.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string"))
    n_shards = int((docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0) // SHARD_BYTES + 8)

    def counted(texts: DataFrame, most: int, at_least: int, now: Proposed, before=None) -> DataFrame:
        now = spark.sparkContext.broadcast(now)
        path = fresh_path(spark, "phrase-counts")
        (texts.mapInArrow(_counter(n_shards, most, now, before), _COUNTS).groupBy("shard").applyInArrow(_frequent(at_least), _COUNTS).write.parquet(path))
        return spark.read.parquet(path)

    sample = docs.where(F.pmod(F.xxhash64("lang", "text"), F.lit(sample_share)) == 0)
    found = counted(sample, most_words - 1, max(1, -(-least * 6 // (10 * sample_share))), Proposed(None, n_shards))
    proposed, _ = _table_of(found, n_shards)
    counts = passed = counted(docs, most_words, least, proposed)
    while True:
        wider, added = _table_of(passed.where((F.col("size") > 0) & (F.col("size") < most_words)), n_shards, proposed)
        if not added:
            break
        passed = counted(docs, most_words, least, wider, spark.sparkContext.broadcast(proposed))
        counts, proposed = counts.unionByName(passed), wider
    return _named(docs, counts, n_shards, most_words)


def _named(docs: DataFrame, counts: DataFrame, n_shards: int, most_words: int) -> DataFrame:
    """The phrases' own words, which every task sends once to the shards that counted them."""
    table = docs.sparkSession.sparkContext.broadcast(_table_of(counts, n_shards)[0])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = np.zeros(0, np.uint64)
        for part in (p for b in batches for p in slices(b, "text", TEXT_BYTES)):
            phrases = Phrases(part)
            words, data = phrases.words, phrases.words.data.tobytes().lower()
            used = np.unique(phrases.lang_of)
            found = [(phrases.lang_keys[used], used, [""] * len(used))]
            for size, keys, there in phrases.sizes(most_words):
                at = np.flatnonzero(there)
                at = at[table.value.has(keys[at])]
                at = at[np.argsort(keys[at])]
                at = at[np.diff(keys[at], prepend=~keys[at[:1]]) != 0]  # one place of each phrase
                last = at[sent[np.minimum(np.searchsorted(sent, keys[at]), len(sent) - 1)] != keys[at]] if len(sent) else at
                found.append((keys[last], phrases.lang_of[last], [b" ".join(data[a:b].split()).decode() for a, b in zip(
                    words.starts[last - size + 1].tolist(), words.ends[last].tolist())]))
            keys = np.concatenate([k for k, _, _ in found])
            sent = distinct(np.concatenate([sent, keys]))
            yield _packed_names(keys, phrases.langs[np.concatenate([i for _, i, _ in found])], [x for _, _, texts in found for x in texts], n_shards)

    def match(names: pa.Table, counted: pa.Table) -> pa.Table:
        """The counted phrases of a shard with their names."""
        keys, first = np.unique(np.frombuffer(b"".join(names["keys"].to_pylist()), np.uint64), return_index=True)
        langs, texts = (names[c].combine_chunks().flatten() for c in ("langs", "phrases"))
        sizes, n = counted["size"].to_numpy(), [np.frombuffer(c, np.int64) for c in counted["counts"].to_pylist()]
        at = pa.array(first[np.searchsorted(keys, np.frombuffer(b"".join(counted["keys"].to_pylist()), np.uint64))])
        return pa.table({"lang": langs.take(at), "phrase": texts.take(at), "size": np.repeat(sizes, [len(x) for x in n]), "n": np.concatenate([*n, np.zeros(0, np.int64)])})

    names = docs.mapInArrow(name, "shard int, keys binary, langs array<string>, phrases array<string>")
    exact = counts.where(F.octet_length("keys") > 0).select("shard", "size", "keys", "counts")
    return names.groupBy("shard").cogroup(exact.groupBy("shard")).applyInArrow(match, "lang string, phrase string, size int, n bigint")


def _packed_names(keys: np.ndarray, langs: np.ndarray, texts: list[str], n_shards: int) -> pa.RecordBatch:
    shard = (keys % np.uint64(n_shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
    bounds = np.append(cuts, len(keys))
    lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(x, pa.string()).take(pa.array(order))) for x in (langs.tolist(), texts)]
    return pa.RecordBatch.from_arrays([pa.array(shard[order][cuts]), packed(keys[order], bounds), *lists], names=["shard", "keys", "langs", "phrases"])


def collocations(phrases: DataFrame, top: int = 2000, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than chance would have it.

    A phrase with ``a`` occurrences is cut in two where a * a / (l * r) is lowest, ``l`` and ``r``
    being the occurrences of the two parts; on equal scores after the fewest words.  ``score``
    is that share in millionths, rounded down; its arithmetic is exact.  Phrases inside a longer
    one that has at least ``covered_percent`` of their occurrences are left out.
    """
    path = fresh_path(phrases.sparkSession, "phrases")
    phrases.write.parquet(path)
    phrases = phrases.sparkSession.read.parquet(path)
    found = phrases.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("cut")), "right": part(F.col("cut") + 1, F.col("size") - F.col("cut"))})
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(n)), ["lang", side])
    whole = lambda c: f"CAST({c} AS DECIMAL(16, 0))"
    score = F.expr(f"(CAST(1000000 AS DECIMAL(7, 0)) * ({whole('a')} * {whole('a')})) DIV ({whole('l')} * {whole('r')})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    longer = found.where("size > 2").select("lang", "size", "a", words.alias("w"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("within"))
    longer = longer.select("lang", "a", F.explode(F.transform(F.sequence(F.lit(1), F.col("size") - F.col("within") + 1), lambda i: F.array_join(F.slice("w", i, F.col("within")), " "))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered_percent, F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(phrases.where("size = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")

