"""Phrase counts and collocations against plain Python on made-up texts."""

import random
import re
from collections import Counter

from meterlens.llm.phrases import collocations, frequent_phrases

SCHEMA = "lang string, text string, phrase int, size string"


def count(rows) -> dict[str, Counter]:
    counts = {}
    for lang, text, *_ in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        low = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\n\v\f\r]", low):
            words = re.findall(r"[^ \t]+", piece)
            found[()] += len(words)
            found.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    return counts


def brute_force(rows, least, top):
    out = set()
    for lang, f in count(rows).items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in found.items():
            if any(len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) and 100 * b >= 50 * a for q, b in found.items()):
                continue
            score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out |= {(lang, i + 1, p.decode(), -a, le, r, f[()], -s) for i, (s, a, p, le, r) in enumerate(sorted(kept)[:top])}
    return out


def made_up_rows():
    rng = random.Random(8)
    words = ["Ab", "b", "çé", "D'", "e", "ſ", "g-h", "i", "\x01", "日本"] + [f"w{i}" for i in range(60)]
    text = lambda n: "".join(rng.choice(words[:10] if rng.random() < 0.7 else words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", "!"]) for _ in range(n))
    rows = [(rng.choice(["en", "de", None, ""]), text(rng.randrange(60)), 0, "x") for _ in range(150)]
    return rows + [("en", None, 0, ""), ("fr", "", 0, ""), ("de", "one long text " * 20_000, 0, "")] + 30 * [("en", "copied words here", 0, "")]


def test_collocations_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    for share, top in ((2, 2000), (50, 7)):  # a small sample proposes little, so that most comes from later passes
        found = collocations(frequent_phrases(docs, 10, 3, share), top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert {tuple(r) for r in found.collect()} == brute_force(rows, 10, top)


def test_empty_table(spark):
    assert not collocations(frequent_phrases(spark.createDataFrame([], SCHEMA))).collect()
