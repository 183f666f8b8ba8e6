"""Exact de-duplication with an updatable index of cuckoo filters over text digests.

The index is a table with one row per shard of the digest space.  A row holds the
shard's cuckoo filter and the shard's content bucket: every live digest with the
document that stays and the number of copies.  A digest that the filter does not
know is new and goes straight into filter and bucket; a filter hit is verified
against the bucket.  When a filter overflows, a filter of twice the size is built
from the digests stored in the bucket.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space; a null text counts as empty.  A text's digest is the SHA-256
of that form, so equal digests are taken as equal texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.session import fresh_path

SLOTS = 4
MAX_MOVES = 200
KEYS_PER_SHARD = 50_000
STATE = "shard int, n_buckets int, slots binary, digests array<binary>, keep_ids array<bigint>, sizes array<bigint>"


class CuckooFilter:
    """16-bit fingerprints in buckets of four slots; each key has two possible buckets."""

    def __init__(self, n_buckets: int, slots: bytes | None = None):
        self.n_buckets = n_buckets
        self.slots = array("H", slots if slots is not None else bytes(2 * SLOTS * n_buckets))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "little") or 1
        one = int.from_bytes(digest[:8], "little") & (self.n_buckets - 1)
        return mark, one, self._other(one, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 >> 7 & (self.n_buckets - 1))

    def _find(self, bucket: int, mark: int) -> int:
        for at in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.slots[at] == mark:
                return at
        return -1

    def __contains__(self, digest: bytes) -> bool:
        mark, one, two = self._places(digest)
        return self._find(one, mark) >= 0 or self._find(two, mark) >= 0

    def insert(self, digest: bytes) -> bool:
        """Add a digest; False if no slot could be freed, which leaves the filter unusable."""
        mark, one, two = self._places(digest)
        for bucket in (one, two):
            at = self._find(bucket, 0)
            if at >= 0:
                self.slots[at] = mark
                return True
        bucket = two
        for move in range(MAX_MOVES):
            at = bucket * SLOTS + (move + mark) % SLOTS
            self.slots[at], mark = mark, self.slots[at]
            bucket = self._other(bucket, mark)
            free = self._find(bucket, 0)
            if free >= 0:
                self.slots[free] = mark
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Take out one copy of a digest that was inserted before."""
        mark, one, two = self._places(digest)
        at = self._find(one, mark)
        self.slots[at if at >= 0 else self._find(two, mark)] = 0


def _filled(digests, n_buckets: int) -> CuckooFilter:
    """A filter of at least ``n_buckets`` buckets that holds all digests."""
    while True:
        made = CuckooFilter(n_buckets)
        if all(made.insert(d) for d in digests):
            return made
        n_buckets *= 2


def _state(shard: int, index: CuckooFilter, bucket: dict) -> pd.DataFrame:
    return pd.DataFrame({"shard": [shard], "n_buckets": [index.n_buckets], "slots": [index.slots.tobytes()],
                         "digests": [list(bucket)], "keep_ids": [[v[0] for v in bucket.values()]],
                         "sizes": [[v[1] for v in bucket.values()]]})


def _load(shard_rows: pd.DataFrame) -> tuple[CuckooFilter, dict]:
    if shard_rows.empty:
        return CuckooFilter(64), {}
    row = shard_rows.iloc[0]
    bucket = {bytes(d): [int(k), int(n)] for d, k, n in zip(row.digests, row.keep_ids, row.sizes, strict=True)}
    return CuckooFilter(int(row.n_buckets), bytes(row.slots)), bucket


def _insert_shard(key, changes: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    index, bucket = _load(stored)
    for digest, keep_id, size in zip(changes.digest, changes.keep_id, changes.group_size, strict=True):
        digest = bytes(digest)
        known = bucket.get(digest) if digest in index else None
        if known:
            known[0], known[1] = min(known[0], keep_id), known[1] + size
            continue
        bucket[digest] = [keep_id, size]
        if not index.insert(digest):
            index = _filled(bucket, 2 * index.n_buckets)
    return _state(int(key[0]), index, bucket)


def _replace_shard(key, changes: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
    index, bucket = _load(stored)
    for digest, keep_id, size in zip(changes.digest, changes.keep_id, changes.group_size, strict=True):
        digest = bytes(digest)
        if size:
            bucket[digest] = [keep_id, size]
        else:
            del bucket[digest]
            index.delete(digest)
    return _state(int(key[0]), index, bucket)


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum up the copies inside each batch, so that a text with very many copies sends few rows."""
    for rows in batches:
        yield rows.groupby(["shard", "digest"], as_index=False).agg(keep_id=("doc_id", "min"), group_size=("doc_id", "size"))


def text_digest(text: Column) -> Column:
    """SHA-256, as 32 bytes, of a text with every run of white space replaced by one space."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex:
    """Live digests of a document collection, kept as Parquet tables in the shared working folder.

    Every change writes new tables and leaves the former ones as they are, so a failed
    change leaves the index as it was.  Documents need a unique ``id_column``; rows
    without an id are left out, as nothing could refer to them.
    """

    def __init__(self, spark, n_shards: int):
        self.spark, self.n_shards = spark, n_shards
        self.shards = spark.createDataFrame([], STATE)
        self.members = spark.createDataFrame([], "doc_id bigint, digest binary, shard int")

    def _write(self, df: DataFrame, name: str) -> DataFrame:
        path = fresh_path(self.spark, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _change(self, changes: DataFrame, change) -> None:
        updated = (changes.groupBy("shard").cogroup(self.shards.groupBy("shard")).applyInPandas(change, STATE))
        self.shards = self._write(updated, "digest-shards")

    def insert(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Add documents; returns their ids and digests."""
        digest = text_digest(docs[text_column])
        added = docs.where(docs[id_column].isNotNull()).select(docs[id_column].cast("bigint").alias("doc_id"), digest.alias("digest"))
        added = self._write(added.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(self.n_shards)).cast("int")), "digest-members")
        partial = added.mapInPandas(_combine, "shard int, digest binary, keep_id bigint, group_size bigint")
        self._change(partial, _insert_shard)
        self.members = self.members.unionByName(added)
        return added

    def delete(self, ids: DataFrame) -> None:
        """Remove the documents whose ``doc_id`` is listed; texts without live copies leave the filters."""
        ids = ids.select(F.col("doc_id").cast("bigint")).distinct()
        touched = self.members.join(ids, "doc_id", "left_semi").select("shard", "digest").distinct()
        live = self._write(self.members.join(ids, "doc_id", "left_anti"), "digest-members")
        left = live.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        self._change(touched.join(left, "digest", "left").select(
            "shard", "digest", "keep_id", F.coalesce("group_size", F.lit(0)).alias("group_size")), _replace_shard)
        self.members = live

    def keys(self) -> DataFrame:
        """One row per live digest: the smallest id that has it, and its number of copies."""
        entry = F.explode(F.arrays_zip("digests", "keep_ids", "sizes"))
        return self.shards.select(entry.alias("e")).select(
            F.col("e.digests").alias("digest"), F.col("e.keep_ids").alias("keep_id"), F.col("e.sizes").alias("group_size"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keys_per_shard: int = KEYS_PER_SHARD) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest``.

    An empty table gives no rows.  Columns other than id and text are ignored.
    """
    n_shards = max(1, -(-docs.count() // keys_per_shard))
    index = DigestIndex(docs.sparkSession, n_shards)
    members = index.insert(docs, id_column, text_column)
    return members.join(index.keys(), "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without those whose text a document with a smaller id already has."""
    found = exact_duplicates(docs, id_column, text_column).where("NOT kept").select(F.col("doc_id").alias(id_column))
    return docs.join(found, id_column, "left_anti").select(docs.columns)
