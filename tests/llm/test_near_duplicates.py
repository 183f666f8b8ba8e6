"""Near-duplicate classes against all pairs of small made-up texts."""

import random

import numpy as np
import pyarrow as pa

from meterlens.llm import near_duplicates
from meterlens.llm.links import connected_classes
from meterlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes, next_length, shingle_sets


def grams(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_classes(rows):
    """Smallest connected id per document, from every pair."""
    sets, parent = {d: grams(t) for d, t in rows}, {d: d for d, _ in rows}

    def find(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                one, two = sorted((find(a), find(b)))
                parent[two] = one
    return {d: find(d) for d in sets}


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    rows = [None, "", "one two", "one  two", "one two three", "same " * 40, "same " * 90]
    for _ in range(40):
        base = [word() for _ in range(rng.randint(20, 300))]
        for _ in range(rng.choice([1, 2, 2, 4])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 60))):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_classes_match_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id bigint, text string, text_id int")
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert got == plain_classes(rows)
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(got.values())


def test_large_group_of_near_copies_is_one_class(spark):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(200)]
    rows = []
    for d in range(400):
        copy = list(base)
        copy[rng.randrange(200)] = f"x{d}"
        rows.append((d, " ".join(copy)))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.class_id for r in got} == {0} and min(r.n_links for r in got) > 0
    # Every two of these texts share at least 186 of 206 n-grams.
    assert min(r.n_links for r in got) >= 398


def test_blocks_of_a_node_compare_every_pair_once(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    rows = [(d, " ".join(f"x{d}" if i == d else f"w{i}" for i in range(200))) for d in range(60)]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.class_id, r.n_links) for r in got} == {(0, 59)}


def test_empty_table(spark):
    assert near_duplicate_classes(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_connected_classes_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 300), (200, 300), (500, 400)]
    got = {r.node: r.class_id for r in connected_classes(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 200: 100, 300: 100, 400: 400, 500: 400}


def test_shingle_sets():
    texts = ["a b c d e f", None, "a b", "a  b\n", "x x x x x x x", " " * 9, "é " * 5]
    sets, offsets = shingle_sets(pa.array(texts), 5)
    assert np.diff(offsets).tolist() == [len(grams(t)) for t in texts]
    assert sets[offsets[2]] == sets[offsets[3]]


def links_at(spark, *similarities):
    return spark.createDataFrame([(i, s) for i, s in enumerate(similarities)], "text_id bigint, weakest double")


def test_prefixes_are_as_short_as_the_links_need(spark):
    assert next_length(links_at(spark), 8, 0.8, 0.9995) == 5  # nothing found, so links at the threshold count
    assert next_length(links_at(spark, *[0.8] * 50), 8, 0.8, 0.9995) == 5
    assert next_length(links_at(spark, *[0.99] * 5000), 8, 0.8, 0.9995) == 8
    assert next_length(links_at(spark, *[0.99] * 5000, *[0.8] * 500), 8, 0.8, 0.9995) == 6
    assert next_length(links_at(spark, 0.9), 8, 0.8, 1.0) == 0


def test_links_of_given_documents_match_all_pairs(spark, data_root):
    """Every link of the given documents is found, as by comparing all pairs."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = lambda recall: {tuple(r) for r in near_duplicate_classes(docs, recall=recall).collect()}
    found, every = rows(0.9999), rows(1.0)
    assert len(found) == docs.count() and max(r[3] for r in every) > 0
    assert len(found & every) >= 0.999 * len(every)
