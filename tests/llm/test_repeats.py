"""Removed passages against a plain search over all windows."""

import random

import pytest

from meterlens.llm.repeats import WINDOW, remove_repeats


def plain(rows):
    first = {}
    texts = {d: (t or "").encode().split() for d, t in rows}
    for d, words in texts.items():
        for i in range(len(words) - WINDOW + 1):
            key = tuple(words[i:i + WINDOW])
            first[key] = min(d, first.get(key, d))
    out = {}
    for d, words in texts.items():
        gone = {j for i in range(len(words) - WINDOW + 1) if first[tuple(words[i:i + WINDOW])] < d for j in range(i, i + WINDOW)}
        out[d] = (len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())
    return out


def made_up(seed, n_words):
    """Texts over few words, with passages of many lengths copied between them."""
    rng = random.Random(seed)
    rows, pool = [], []
    for d in range(150):
        words = []
        while len(words) < rng.choice([0, 5, 12, 13, 14, 80, 300]):
            if pool and rng.random() < 0.3:
                source = rng.choice(pool)
                at = rng.randrange(len(source))
                words += source[at:at + rng.randint(5, 40)]
            else:
                words += rng.choices([f"w{i}" for i in range(n_words)], k=rng.randint(1, 20))
        pool += [words] * bool(words)
        rows.append((d * 3 % 151, rng.choice([" ", "\n", "  ", "\t\r\n"]).join(words)))
    rng.shuffle(rows)
    return rows + [(1000, None), (1001, ""), (1002, " é " * 40), (1003, "é " * 60), (1004, "hot passage " * 20 + "end")] + [
        (d, "hot passage " * 20 + f"own {d}") for d in range(1005, 1100)]


@pytest.mark.parametrize(("seed", "n_words"), [(1, 2), (2, 5), (3, 40), (4, 5000)])
def test_matches_plain_search(spark, seed, n_words):
    rows = made_up(seed, n_words)
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id bigint, text string, keys int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(docs).collect()}
    assert got == plain(rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
