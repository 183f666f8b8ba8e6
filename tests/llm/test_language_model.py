"""Exact parts of language-model scores against plain counts, and the quality of the rest."""

import math
import random
from collections import Counter

import numpy as np

from meterlens.llm.language_model import levels, score_texts


def test_counts_and_baseline_match_plain_computation(spark):
    rng = random.Random(4)
    rows = [(d, " ".join(rng.choices(["the", "The", "of"] + [f"w{i}É" for i in range(400)], weights=[90, 9, 50] + [1] * 400, k=rng.randint(0, 90))))
            for d in range(300)] + [(900, None), (901, " \n"), (902, "never seen")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in score_texts(docs, docs.where("doc_id % 7 <> 2 AND doc_id <> 902")).collect()}
    fold = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").split() + [None]
    counts = Counter(w for d, t in rows if d % 7 != 2 and d != 902 for w in fold(t))
    n, v = sum(counts.values()), len(counts)
    for d, t in rows:
        words = fold(t)
        assert (got[d].n_tokens, got[d].n_known, got[d].train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(got[d].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), rel_tol=1e-9)
        assert got[d].score < 0


def test_pairs_help_on_text_with_order(spark):
    rng = random.Random(1)
    def text():
        word, out = 0, []
        for _ in range(200):
            word = (word * 7 + rng.randint(1, 3)) % 500
            out.append(f"w{word}")
        return " ".join(out)
    docs = spark.createDataFrame([(d, text()) for d in range(300)], "doc_id bigint, text string")
    rows = score_texts(docs, docs.where("doc_id < 250")).where("doc_id >= 250").collect()
    assert sum(r.score for r in rows) > 0.6 * sum(r.base_score for r in rows)


def test_filter_too_large_to_broadcast_gives_the_same_scores(spark):
    rng = random.Random(2)
    rows = [(d, " ".join(f"w{int(rng.paretovariate(0.6)) % 5000}" for _ in range(rng.randint(0, 150)))) for d in range(300)] + [(900, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    whole, apart = ({r.doc_id: r for r in score_texts(docs, docs.where("doc_id < 250"), **limit).collect()} for limit in ({}, {"filter_bytes": 4_000}))
    assert len(whole) == len(apart) == len(rows)
    for d, r in whole.items():
        assert apart[d][:4] == r[:4] and math.isclose(apart[d].score, r.score, rel_tol=1e-9)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert score_texts(empty, empty).count() == 0
    row = score_texts(spark.createDataFrame([(1, "a")], "doc_id bigint, text string"), empty).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0.0)


def test_levels():
    assert levels(np.array([1, 2, 3, 4, 1024]), 2.0).tolist() == [1, 2, 2, 3, 11]
