"""Language-model scores from a log-frequency Bloom filter.

Counts of words and word pairs are quantised to powers of a base.  A key of level q is
entered in the filter as the items (key, 1) to (key, q), so a count is read back by
asking for one item after the other until one is missing.  The filter consists of
segments, one for each shard of the key space, and every shard's task fills its own.
Segments grow with their items, so false counts stay equally rare in any corpus.  A filter
of up to ``FILTER_BYTES`` is broadcast.  The segments of a larger one stay in their shards:
slices of documents send them their distinct keys and get back the levels.

Words that make up more than ``FREQUENT`` of all tokens, of which there can be only
1 / ``FREQUENT``, keep exact counts in a table of their own.  Other exact counts, which
the baseline needs, stay in their shards: documents send them their words and get back
partial sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.words import distinct, mix, packed, slices, split_words
from meterlens.session import fresh_path

FREQUENT = 1e-4
BASES = (1.3, 2.0)  # of the quantised counts of words and of pairs
PROBES = 5
BITS_PER_ITEM = 8
FILTER_BYTES = 256 << 20  # the largest filter that is broadcast
SHARD_BYTES = 8 << 20
TEXT_BYTES = 2 << 20  # of a slice of texts; more would need more memory per worker
CONTEXT_WEIGHT = 20.0
END = mix(np.array([7], np.uint64))[0]  # the token that ends each text
SUMS = ("n_tokens", "n_known", "logs", "score")
_COUNTS = "shard int, kind int, keys binary, counts binary"
_PARTIAL_SUMS = "bucket int, ids binary, sums binary"


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, with an end after each text, and where each text begins."""
    words = split_words(texts, lower=True)
    offsets = words.offsets + np.arange(len(words.offsets))
    tokens = np.full(offsets[-1], END)
    tokens[np.arange(len(words.hashes)) + words.text_of] = words.hashes
    return tokens, offsets


def _pairs(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it; a text's first token follows an end."""
    before = np.concatenate([[END], tokens[:-1]])
    before[offsets[:-1]] = END
    return mix(before * np.uint64(5) + tokens)


def _count(n_shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text", TEXT_BYTES)):
            tokens, offsets = _tokens(part["text"])
            for kind, keys in enumerate((tokens, _pairs(tokens, offsets))):
                keys, counts = np.unique(keys, return_counts=True)
                shard = (keys % np.uint64(n_shards)).astype(np.int32)
                order = np.argsort(shard, kind="stable")
                cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
                bounds = np.append(cuts, len(keys))
                yield pa.RecordBatch.from_arrays([
                    pa.array(shard[order][cuts]), pa.array(np.full(len(cuts), kind, np.int32)),
                    packed(keys[order], bounds), packed(counts[order].astype(np.int64), bounds)], names=["shard", "kind", "keys", "counts"])

    return count


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
    keys, inverse = np.unique(keys, return_inverse=True)
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.int64)
    return keys, np.bincount(inverse, counts, len(keys)).astype(np.int64)


def _places(keys: np.ndarray, level: np.ndarray | int, bits: np.ndarray | int):
    """The bit positions of the items (key, level)."""
    one = mix(keys + np.uint64(0x9E3779B97F4A7C15) * np.asarray(level, np.uint64))
    two = (one >> np.uint64(32)) | np.uint64(1)
    for k in range(PROBES):
        yield (one + np.uint64(k) * two) % np.asarray(bits, np.uint64)


def levels(counts: np.ndarray, base: float) -> np.ndarray:
    """Quantised counts: 1 for a count of one, one more for each factor of ``base``."""
    return 1 + np.floor(np.log(counts) / np.log(base) + 1e-9).astype(int)


def middles(level: np.ndarray, base: float) -> np.ndarray:
    """The count in the middle of each level; 0 for level 0."""
    return np.where(level > 0, np.maximum(1, (base ** (level - 1.0) + base**level - 1) / 2), 0)


def _segment(table: pa.Table) -> pa.Table:
    """A shard's counts: exact ones of words, and its segment of the filter."""
    shard = table["shard"][0].as_py()
    kinds, found, exact = table["kind"].to_numpy(), [], (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    for kind, base in enumerate(BASES):
        keys, counts = _summed(table.filter(pa.array(kinds == kind)))
        exact = exact if kind else (keys, counts)
        found.append((keys + np.uint64(kind), levels(np.maximum(counts, 1), base).astype(np.uint8)))
    n_bytes = max(8, sum(int(level.sum()) for _, level in found) * BITS_PER_ITEM // 8 + 1)
    bits = np.zeros(8 * n_bytes, bool)
    for keys, level in found:  # one level after the other, as the items of all would need several times the room
        for q in range(1, int(level.max(initial=0)) + 1):
            keys, level = keys[level >= q], level[level >= q]
            for place in _places(keys, q, 8 * n_bytes):
                bits[place.astype(np.int64)] = True
    return pa.table({"shard": pa.array([shard], pa.int32()), "keys": [exact[0].tobytes()], "counts": [exact[1].tobytes()],
                     "total": [int(exact[1].sum())], "distinct": [len(exact[0])], "segment": [np.packbits(bits, bitorder="little").tobytes()]})


@dataclass
class CountFilter:
    """The broadcast model: filter segments if they are small enough, exact counts of frequent words, and totals."""

    segments: np.ndarray
    starts: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray
    total: int
    distinct: int

    def exact(self, keys: np.ndarray) -> np.ndarray:
        """Counts of frequent words; 0 for others."""
        if not len(self.frequent):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.frequent, keys), len(self.frequent) - 1)
        return np.where(self.frequent[at] == keys, self.frequent_counts[at], 0)

    def read(self, keys: np.ndarray, kind: int) -> np.ndarray:
        """The levels of keys, read back from the filter."""
        shard = (keys % np.uint64(len(self.starts) - 1)).astype(np.int64)
        start, bits = self.starts[shard], 8 * (self.starts[shard + 1] - self.starts[shard])
        level, open_ = np.zeros(len(keys), int), np.flatnonzero(bits > 0)
        while len(open_):
            found = np.ones(len(open_), bool)
            for place in _places(keys[open_] + np.uint64(kind), level[open_] + 1, bits[open_]):
                place = place.astype(np.int64)
                found &= self.segments[start[open_] + (place >> 3)] >> (place & 7).astype(np.uint8) & 1 == 1
            open_ = open_[found]
            level[open_] += 1
        return level

    def questions(self, tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct rarer words and word pairs whose levels ``log_probabilities`` needs."""
        keys = distinct(tokens)
        return keys[self.exact(keys) == 0], distinct(_pairs(tokens, offsets))

    def log_probabilities(self, tokens: np.ndarray, offsets: np.ndarray, word_levels: np.ndarray, pair_levels: np.ndarray) -> np.ndarray:
        """log10 probability of each token after the one before it, from the levels of its ``questions``."""
        keys, inverse = np.unique(tokens, return_inverse=True)
        exact = self.exact(keys)
        counts = exact.astype(float)
        counts[exact == 0] = middles(word_levels, BASES[0])
        single = counts[inverse]
        before = np.concatenate([[0.0], single[:-1]])
        before[offsets[:-1]] = counts[keys == END][0] if len(keys) else 0
        _, inverse = np.unique(_pairs(tokens, offsets), return_inverse=True)
        both = middles(pair_levels, BASES[1])[inverse]
        weight = before / (before + CONTEXT_WEIGHT)
        follows = np.minimum(both / np.maximum(before, 1), 1)
        return np.log10(weight * follows + (1 - weight) * (single + 1) / (self.total + self.distinct + 1))


def score_texts(docs: DataFrame, training: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Score ``docs`` with a model of ``training``; both have ``doc_id`` and ``text``.

    Returns per document ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under exact word counts plus one) and ``score`` (log10
    probability under the filter's word and pair counts).  A null text counts as empty and
    has one token, its end.  Ids must be unique; rows without an id are left out.
    A filter of more than ``filter_bytes`` is not broadcast; the scores are the same.
    """
    spark = docs.sparkSession
    docs, training = (d.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) for d in (docs, training))
    size = training.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    n_shards = size // SHARD_BYTES + 8
    path = fresh_path(spark, "counts")
    (training.mapInArrow(_count(n_shards), _COUNTS).groupBy("shard").applyInArrow(
        _segment, "shard int, keys binary, counts binary, total bigint, distinct bigint, segment binary").write.parquet(path))
    shards = spark.read.parquet(path)
    sums = shards.agg(F.sum("total"), F.sum("distinct"), F.sum(F.octet_length("segment").cast("bigint"))).first()
    total, distinct, sent = sums[0] or 0, sums[1] or 0, (sums[2] or 0) <= filter_bytes

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch["keys"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                counts = np.frombuffer(counts, np.int64)
                often = counts > FREQUENT * total
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(keys, np.int64)[often]), pa.array(counts[often])], names=["key", "n"])

    common = shards.select("keys", "counts").mapInArrow(frequent, "key bigint, n bigint").collect()  # 1 / FREQUENT rows at most
    common = np.array(sorted((r.key & (1 << 64) - 1, r.n) for r in common), np.uint64).reshape(-1, 2)
    starts = np.zeros(n_shards + 1, np.int64)
    if sent:
        for r in shards.select("shard", F.octet_length("segment").alias("size")).collect():
            starts[r.shard + 1] = r.size
    starts = np.cumsum(starts)
    segments = np.zeros(starts[-1], np.uint8)  # filter_bytes at most
    if sent:
        for r in shards.select("shard", "segment").toLocalIterator():
            segments[starts[r.shard]:starts[r.shard + 1]] = np.frombuffer(r.segment, np.uint8)
    model = spark.sparkContext.broadcast(CountFilter(segments, starts, common[:, 0].copy(), common[:, 1].astype(np.int64), total, distinct))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scores, and per shard the rarer words of each text with their number."""
        own = model.value
        for part in (p for b in batches for p in slices(b, "text", TEXT_BYTES)):
            tokens, offsets = _tokens(part["text"])
            ids, owner = part["doc_id"].to_numpy(), np.repeat(np.arange(len(part)), np.diff(offsets))
            exact = own.exact(tokens)
            add = lambda values: np.add.reduceat(values, offsets[:-1])
            scores = np.zeros(len(part))  # summed up in _read_in_shards if the filter is not here
            if sent:
                scores = add(own.log_probabilities(tokens, offsets, *(own.read(k, kind) for kind, k in enumerate(own.questions(tokens, offsets)))))
            yield _rows(n_shards + ids % n_shards, ids, np.diff(offsets), add((exact > 0).astype(np.int64)),
                        add(np.where(exact > 0, np.log10(exact + 1.0), 0)), scores, None)
            rare = exact == 0
            keys, owner = tokens[rare], owner[rare]
            shard = (keys % np.uint64(n_shards)).astype(np.int64)
            order = np.lexsort((owner, shard))
            shard, keys, owner = shard[order], keys[order], owner[order]
            cuts = np.flatnonzero(np.diff(shard, prepend=-1))
            bounds = np.append(cuts, len(shard))
            none = np.zeros(len(cuts))
            yield _rows(shard[cuts], none, none, none, none, none, (packed(ids[owner], bounds), packed(keys, bounds)))

    def known(key, asked: pa.Table, stored: pa.Table) -> pa.Table:
        """Sums over the words that texts sent to this shard; finished sums pass."""
        done = asked.filter(pa.array([len(k) == 0 for k in asked["keys"].to_pylist()], pa.bool_()))
        ids, values = done["doc_id"].to_numpy(), np.stack([done[c].to_numpy().astype(float) for c in SUMS], axis=1)
        if key[0].as_py() < n_shards:
            ids, keys = (np.frombuffer(b"".join(asked[c].to_pylist()), t) for c, t in (("ids", np.int64), ("keys", np.uint64)))
            counts = np.zeros(len(keys))
            if len(stored) and len(stored["keys"][0].as_py()):
                have, of = (np.frombuffer(stored[c][0].as_py(), t) for c, t in (("keys", np.uint64), ("counts", np.int64)))
                at = np.minimum(np.searchsorted(have, keys), len(have) - 1)
                counts = np.where(have[at] == keys, of[at], 0)
            ids, owner = np.unique(ids, return_inverse=True)
            values = np.zeros((len(ids), len(SUMS)))
            values[:, 1] = np.bincount(owner, counts > 0, len(ids))
            values[:, 2] = np.bincount(owner, np.log10(counts + 1.0), len(ids))
        return _partial_sums(ids, values, n_shards)

    def gather(table: pa.Table) -> pa.Table:
        """One row per document from all shards' sums."""
        ids, owner = np.unique(np.frombuffer(b"".join(table["ids"].to_pylist()), np.int64), return_inverse=True)
        values = np.frombuffer(b"".join(table["sums"].to_pylist()), float).reshape(-1, len(SUMS))
        sums = [np.bincount(owner, v, len(ids)).astype(float) for v in values.T]
        return pa.table({"doc_id": ids, "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64), "logs": sums[2], "score": sums[3]})

    asked = docs.mapInArrow(score, "shard int, doc_id bigint, n_tokens bigint, n_known bigint, logs double, score double, ids binary, keys binary")
    whole = (asked.groupBy("shard").cogroup(shards.select("shard", "keys", "counts").groupBy("shard"))
             .applyInArrow(known, _PARTIAL_SUMS))
    if not sent:
        whole = whole.unionByName(_read_in_shards(docs, shards, model, n_shards))
    whole = whole.groupBy("bucket").applyInArrow(gather, "doc_id bigint, n_tokens bigint, n_known bigint, logs double, score double")
    return whole.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
                        (F.col("logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"), "score")


def _partial_sums(ids: np.ndarray, values: np.ndarray, n_buckets: int) -> pa.Table:
    """Sums of texts (one column for each of ``SUMS``), packed by the bucket that adds them up."""
    bucket = ids % n_buckets
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    bounds = np.append(cuts, len(ids))
    return pa.table({"bucket": pa.array(bucket[order][cuts], pa.int32()), "ids": packed(ids[order], bounds),
                     "sums": packed(values[order].ravel(), bounds * len(SUMS))})


def _read_in_shards(docs: DataFrame, shards: DataFrame, model, n_shards: int) -> DataFrame:
    """Partial sums with the score of each text, from filter segments that stay in their shards."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per slice of texts, named by its first id: its tokens (kind -1), and its distinct keys for each shard."""
        for part in (p for b in batches for p in slices(b, "text", TEXT_BYTES)):
            tokens, offsets = _tokens(part["text"])
            ids = part["doc_id"].to_numpy()
            rows = [(-1, -1, ids.tobytes(), offsets.astype(np.int64).tobytes(), tokens.tobytes())]
            for kind, keys in enumerate(model.value.questions(tokens, offsets)):
                shard = (keys % np.uint64(n_shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                cuts = np.flatnonzero(np.diff(shard[order], prepend=-1))
                rows += [(int(shard[order[a]]), kind, b"", b"", keys[order[a:b]].tobytes()) for a, b in zip(cuts, np.append(cuts[1:], len(keys)))]
            shard, kind, ids_, offsets_, keys = zip(*rows)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(rows), ids[0])), pa.array(shard, pa.int32()), pa.array(kind, pa.int32()),
                pa.array(ids_, pa.binary()), pa.array(offsets_, pa.binary()), pa.array(keys, pa.binary())],
                names=["slice", "shard", "kind", "ids", "offsets", "keys"])

    def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
        segment = np.frombuffer(stored["segment"][0].as_py() if len(stored) else b"", np.uint8)
        own = CountFilter(segment, np.array([0, len(segment)]), np.zeros(0, np.uint64), np.zeros(0, np.int64), 0, 0)
        found = [own.read(np.frombuffer(k, np.uint64), kind).astype(np.uint8).tobytes()
                 for k, kind in zip(asked["keys"].to_pylist(), asked["kind"].to_pylist(), strict=True)]
        return asked.select(["slice", "shard", "kind"]).append_column("levels", pa.array(found, pa.binary()))

    def finish(texts: pa.Table, answers: pa.Table) -> pa.Table:
        ids, offsets, tokens = (np.frombuffer(texts[c][0].as_py(), t) for c, t in (("ids", np.int64), ("offsets", np.int64), ("keys", np.uint64)))
        answers, levels_ = answers.sort_by("shard"), []
        for kind, keys in enumerate(model.value.questions(tokens, offsets)):
            found = np.zeros(len(keys), int)
            found[np.argsort(keys % np.uint64(n_shards), kind="stable")] = np.frombuffer(
                b"".join(answers.filter(pa.array(answers["kind"].to_numpy() == kind))["levels"].to_pylist()), np.uint8)
            levels_.append(found)
        values = np.zeros((len(ids), len(SUMS)))
        values[:, SUMS.index("score")] = np.add.reduceat(model.value.log_probabilities(tokens, offsets, *levels_), offsets[:-1])
        return _partial_sums(ids, values, n_shards)

    path = fresh_path(docs.sparkSession, "questions")  # written, so that both sides below have the same slices
    docs.mapInArrow(ask, "slice bigint, shard int, kind int, ids binary, offsets binary, keys binary").write.parquet(path)
    asked = docs.sparkSession.read.parquet(path)
    answers = (asked.where("kind >= 0").select("slice", "shard", "kind", "keys").groupBy("shard")
               .cogroup(shards.select("shard", "segment").groupBy("shard")).applyInArrow(answer, "slice bigint, shard int, kind int, levels binary"))
    return (asked.where("kind < 0").select("slice", "ids", "offsets", "keys").groupBy("slice")
            .cogroup(answers.groupBy("slice")).applyInArrow(finish, _PARTIAL_SUMS))


def _rows(shard, ids, n_tokens, n_known, logs, score, questions) -> pa.RecordBatch:
    whole = lambda x: pa.array(np.asarray(x).astype(np.int64))
    blank = pa.array([b""] * len(shard), pa.binary())
    ids_, keys = questions or (blank, blank)
    return pa.RecordBatch.from_arrays([pa.array(np.asarray(shard).astype(np.int32)), whole(ids), whole(n_tokens), whole(n_known),
                                       pa.array(np.asarray(logs, float)), pa.array(np.asarray(score, float)), ids_, keys],
                                      names=["shard", "doc_id", "n_tokens", "n_known", "logs", "score", "ids", "keys"])
