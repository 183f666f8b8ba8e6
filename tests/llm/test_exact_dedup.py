"""Exact de-duplication against a plain computation, and changes of the live index."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from meterlens.llm.exact_dedup import CuckooFilter, DigestIndex, _filled, drop_exact_duplicates, exact_duplicates

TEXTS = [None, "", " ", "a b", "a\n\tb", "a  b ", "a b ", "x" * 50_000, "ä b", "a b"]


def plain(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(doc_id)
    return {d: (min(g), len(g), d == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}


def docs_of(spark, rows):
    return spark.createDataFrame([(d, t, "en") for d, t in rows], "doc_id bigint, text string, digest string")


def found(df):
    return {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest).hex()) for r in df.collect()}


def test_matches_plain_grouping(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(TEXTS) if i % 3 else "hot text") for i in range(600)] + [(i, f"own {i}") for i in range(600, 1500)]
    rng.shuffle(rows)
    assert found(exact_duplicates(docs_of(spark, rows), keys_per_shard=200)) == plain(rows)


def test_drop_keeps_columns_and_first_copies(spark):
    rows = [(5, "a b"), (2, "a  b"), (9, None), (7, "")]
    left = drop_exact_duplicates(docs_of(spark, rows))
    assert left.columns == ["doc_id", "text", "digest"]
    assert sorted(r.doc_id for r in left.collect()) == [2, 7]


def test_empty_table(spark):
    assert exact_duplicates(docs_of(spark, [])).count() == 0


def test_insert_and_delete_follow_live_documents(spark):
    first, second = [(1, "a"), (2, "a"), (3, "b")], [(0, "b"), (4, "c"), (5, "a")]
    index = DigestIndex(spark, 2)
    index.insert(docs_of(spark, first))
    index.insert(docs_of(spark, second))
    index.delete(spark.createDataFrame([(1,), (4,), (99,)], "doc_id bigint"))
    live = plain([r for r in first + second if r[0] not in (1, 4)])
    want = {(v[0], v[1], v[3]) for v in live.values()}
    assert {(r.keep_id, r.group_size, r.d.lower()) for r in index.keys().withColumn("d", F.hex("digest")).collect()} == want


@pytest.mark.parametrize("n", [1, 100, 3000])
def test_filter_knows_all_keys_after_overflow_and_deletion(n):
    keys = [hashlib.sha256(str(i).encode()).digest() for i in range(n)]
    made = _filled(keys, 1)
    assert all(k in made for k in keys)
    for k in keys[::2]:
        made.delete(k)
    assert all(k in made for k in keys[1::2])
    unseen = [hashlib.sha256(f"no {i}".encode()).digest() for i in range(2000)]
    assert sum(k in made for k in unseen) < 20
    assert not CuckooFilter(4).slots.count(1)
