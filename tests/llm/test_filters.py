"""Toxicity, quality, benchmark overlaps and secrets on small made-up documents."""

import contextlib
import hashlib
import io
import random

import numpy as np
import pyarrow as pa

from meterlens.llm import decontamination, quality, queries, secrets, toxicity
from pyspark.sql import functions as F

WORDS = [a + b for a in ("ba", "ko", "ti", "mu", "re") for b in ("lan", "dor", "mis", "pe", "sun", "gar")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def test_toxicity_learns_made_up_insults(spark):
    rng = random.Random(1)
    rows = []
    for d in range(1500):
        words, bad = prose(rng, rng.randint(5, 120)).split(), d % 5 == 0
        if bad:  # invented insults
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(["Zorkface!", "blimhead", "vurmp,"]))
        rows.append((d, " ".join(words), rng.choice(["en", "de", None]), int(bad), 7.0))
    rows += [(None, "vurmp", "en", None, 0.0), (9000, None, None, None, 0.0), (9001, "", "en", None, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int, score double")
    model = toxicity.fit_toxicity(docs.where("doc_id < 1000"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    right = sum(got[d].toxic == bool(y) for d, _, _, y, _ in rows[1000:1500])
    assert right >= 490
    left = toxicity.drop_toxic(docs, model)
    assert left.columns == docs.columns and left.where("doc_id IS NULL OR doc_id >= 9000").count() == 3


def test_toxicity_learns_from_every_labelled_row(spark):
    """Each of many made-up insults stands in a few rows only, so a model of some of the rows would miss most."""
    rng = random.Random(3)
    insults = [f"zork{a}{b}" for a in WORDS[:10] for b in WORDS[10:16]]
    rows = [(d, prose(rng, 20) + (f" {insults[d // 4 % 60]}" if d % 4 == 0 else ""), "en", int(d % 4 == 0)) for d in range(2400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int"), 400)
    new = spark.createDataFrame([(i, f"{prose(rng, 20)} {x}", "en") for i, x in enumerate(insults)] + [(100 + i, prose(rng, 21), "en") for i in range(60)],
                                "doc_id bigint, text string, lang string")
    found = {r.doc_id for r in toxicity.score_toxicity(new, model).where("toxic").collect()}
    assert len([d for d in found if d < 100]) >= 57 and len([d for d in found if d >= 100]) <= 3


def test_toxicity_shuffles_no_texts(spark):
    """Labels from a table of their own give the same model, and toxic documents are dropped where they are read."""
    rng = random.Random(4)
    rows = [(d, prose(rng, 20) + (" zorkface" if d % 3 == 0 else ""), "en", int(d % 3 == 0)) for d in range(300)]  # an invented insult
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), labels=docs.select("doc_id", "toxic"))
    assert np.array_equal(model.values(), toxicity.fit_toxicity(docs).values())
    left = toxicity.drop_toxic(docs, model)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        left.explain()
    assert "Exchange" not in plan.getvalue() and "Join" not in plan.getvalue()
    assert {r.doc_id for r in left.collect()} == {d for d in range(300) if d % 3}


def test_toxicity_of_neighbouring_texts_is_independent():
    model = toxicity.train(*toxicity._buckets(pa.array(["a b c", "d e", "f", ""] * 5)), np.array([1, 0, 0, 0] * 5), epochs=2)
    texts, tables = ["a b c", None, "d", "x y z w"], model.tables()
    alone = [model.scores(*toxicity._buckets(pa.array([t], pa.string())), tables)[0] for t in texts]
    assert np.allclose(alone, model.scores(*toxicity._buckets(pa.array(texts, pa.string())), tables))


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "a", "en", 0)], "doc_id bigint, text string, lang string, toxic int")
    assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs.where("false"))).count() == 1


def test_benchmark_overlaps_tolerate_replaced_words(spark):
    rng = random.Random(2)
    own = lambda n: " ".join(f"q{rng.randrange(10**6)}" for _ in range(n))
    items = [own(30) for _ in range(5)] + ["too short", None]
    changed = items[1].split()
    changed[8] = changed[20] = "other"
    part = " ".join(items[2].split()[9:21])  # twelve words are too few
    longer = " ".join(items[2].split()[9:22])
    docs = [(1, f"{own(20)}\n{items[0].upper()}! {own(9)}"), (2, own(3) + " " + " ".join(changed)), (3, part + " " + own(40)), (10, own(5) + " " + longer + " " + own(40)), (4, None), (5, ""),
            (6, "too short"), (7, items[3]), (8, items[3]), (None, items[3]), (9, items[4].split(" ", 2)[2])]
    docs = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id bigint, text string, item_id int")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.n_agreeing for r in decontamination.find_benchmark_overlaps(docs, benchmark).collect()}
    assert got == {(1, 0): 30, (2, 1): 28, (7, 3): 30, (8, 3): 30, (9, 4): 28, (10, 2): 13}
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {3, 4, 5, 6, None}
    assert decontamination.find_benchmark_overlaps(docs.where("false"), benchmark).count() == 0


def test_benchmark_overlaps_match_a_search_of_all_places(spark):
    """Texts of few different words, so that chance overlaps of every kind occur."""
    rng = random.Random(7)
    items = [[rng.choice("abcde") for _ in range(rng.randint(6, 40))] for _ in range(12)]
    docs = [[rng.choice("abcde") for _ in range(rng.randint(0, 60))] for _ in range(160)]
    for d in range(0, 160, 2):  # with a part of an item, some of its words replaced
        item = rng.choice(items)
        start = rng.randrange(len(item) - 5)
        docs[d] += [w if rng.random() < 0.85 else "x" for w in item[start:start + rng.randint(6, 40)]]
    expected = {}
    for d, words in enumerate(docs):
        for i, item in enumerate(items):
            for shift in range(-len(item), len(words)):
                agree = [0 <= shift + k < len(words) and words[shift + k] == w for k, w in enumerate(item)]
                width = min(24, len(item))
                dense = max(sum(agree[s:s + width]) for s in range(len(item) - width + 1)) >= 0.7 * width
                run = any(all(agree[s:s + 13]) for s in range(len(item) - 12))
                if len(item) >= 8 and sum(agree) >= 8 and (dense or run or sum(agree) >= 0.7 * len(item)):
                    expected[d, i] = max(sum(agree), expected.get((d, i), 0))
    found = decontamination.find_benchmark_overlaps(
        spark.createDataFrame([(d, " ".join(w)) for d, w in enumerate(docs)], "doc_id bigint, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id): r.n_agreeing for r in found.collect()} == expected and len(expected) > 20


def test_quality_shrinks_sparse_sites(spark):
    rng = random.Random(3)
    rows = []
    for d in range(900):
        site, good = ("good.example", True) if d % 3 else ("bad.example", rng.random() < 0.1)
        rows.append((d, prose(rng, 40) + ("." if good else " ###$$$ ||" * 5), site, int(good)))
    rows += [(1000, prose(rng, 40), "new.example", None), (1001, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, quality.fit_classifier(docs, docs)).collect()}
    assert len(got) == len(rows)
    assert sum(got[d].keep == bool(q) for d, _, _, q in rows[:900]) >= 890
    assert got[0].host_share < 0.2 < 0.95 < got[1].host_share
    assert got[0].host_share < got[1000].host_share < got[1].host_share
    assert quality.score_quality(docs.where("false"), None).count() == 0


def test_quality_of_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    model = quality.fit_classifier(docs, labels.where(~held_out), 1500)
    rows = quality.score_quality(docs, model).join(labels.where(held_out), "doc_id").select("score", "quality").toPandas()
    good, bad = (rows[rows.quality == q].score.to_numpy() for q in (1, 0))
    assert len(good) > 100 < len(bad) and (good[:, None] > bad).mean() > 0.95


def test_few_of_many_labels_are_chosen(spark):
    labels = spark.range(50_000).withColumnRenamed("id", "doc_id")
    chosen = quality.chosen_labels(labels, 1000)
    assert chosen.count() == 1000 and chosen.distinct().count() == 1000
    assert quality.chosen_labels(labels, 10**6).count() == 50_000


def test_forest_removes_long_words(spark):
    rng = random.Random(4)
    rows = []
    for d in range(300):  # invented credentials, digests without a name, and long words
        value = "".join(rng.choices("0123456789abcdef", k=40))
        extra = f'token = "{value}" ' if d % 3 == 0 else "".join(rng.choices(WORDS, k=5)) + " "
        rows.append((d, prose(rng, 10) + " " + extra + prose(rng, 5), "src", None if d % 2 else int(d % 3 == 0)))
    rows += [(900, None, None, None), (901, "", "x", None), (902, "z" * 100_000, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, label int")
    pieces = docs.where("doc_id % 3 = 1").select(F.explode(secrets.dictionary_pieces(F.col("text"))).alias("piece"))
    found = secrets.add_features(secrets.find_candidates(docs), pieces)
    model = secrets.fit_forest(found.join(docs.select("doc_id", "label"), "doc_id"))
    got = {r.doc_id: r.is_secret for r in secrets.judge(found, model).collect()}
    assert len(got) == 301 and all(got[d] == (d % 3 == 0) for d in range(300))
    assert secrets.judge(found, None).where("is_secret").count() == 301


def test_part_of_a_long_benchmark_text_is_found(spark):
    rng = random.Random(5)
    own = lambda n: " ".join(f"q{rng.randrange(10**6)}" for _ in range(n))
    item = own(100)  # made-up words
    part = item.split()[40:66]
    part[9] = "other"
    docs = spark.createDataFrame([(1, own(50) + " " + " ".join(part) + " " + own(50)), (2, own(90))], "doc_id bigint, text string")
    found = decontamination.find_benchmark_overlaps(docs, spark.createDataFrame([(7, item)], "item_id bigint, text string")).collect()
    assert [(r.doc_id, r.item_id, r.n_agreeing, r.n_words) for r in found] == [(1, 7, 25, 100)]


def test_every_pattern_of_replaced_words_is_found(spark):
    rng = random.Random(6)
    items, docs = [], []
    for d in range(400):  # made-up words
        n = rng.randint(8, 24)
        item = [f"q{rng.randrange(10**9)}" for _ in range(n)]
        most = n - max(8, -(-7 * n // 10))
        places = range(3, n, 4) if d % 4 == 0 and len(range(3, n, 4)) <= most else rng.sample(range(n), most)
        items.append((d, " ".join(item)))
        docs.append((d, " ".join("other" if i in places else w for i, w in enumerate(item))))
    docs, items = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.find_benchmark_overlaps(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(d, d) for d in range(400)]


def test_masks_leave_out_every_three_positions():
    left_out = [set(range(8)) - set(m) for m in decontamination.MASKS]
    assert all(any({a, b, c} <= x for x in left_out) for a in range(8) for b in range(a) for c in range(b))


def test_assigned_secrets_in_any_notation(spark, tmp_path):
    rng = random.Random(7)
    value = lambda n=40: "".join(rng.choices("0123456789abcdef", k=n))
    # All credentials are invented for this test.
    keys = [value() for _ in range(4)]
    texts = [f'token="{keys[0]}" ', f"API_KEY={keys[1]}", f'{{"user":"ann","auth_token":"{keys[2]}","n":1}}', f"https://x.example/a?b=1&token={keys[3]}&c=2",
             "password=hunter2!", "db_password: 'Tr0ub4dor&3'", 'secret = "a1"']
    secret = [*keys, "hunter2!", "Tr0ub4dor&3", "a1"]
    rows = [(d, f"{prose(rng, 9)} {t} {prose(rng, 5)}", "src") for d, t in enumerate(texts)]
    rows += [(100 + d, f'{prose(rng, 9)} token = "{value()}" {prose(rng, 9)}', "src") for d in range(60)]
    rows += [(200 + d, f"{prose(rng, 9)} {''.join(rng.choices(WORDS, k=5))} {value()} {prose(rng, 9)}", "src") for d in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = {(r.doc_id, r.candidate) for r in secrets.find_candidates(docs).collect()}
    assert {(d, s) for d, s in enumerate(secret)} <= found
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, prose(rng, 200))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    judged = {(r.doc_id, r.candidate_sha256): r.is_secret for r in queries.secret_findings(spark, str(tmp_path)).collect()}
    assert all(judged[d, hashlib.sha256(s.encode()).hexdigest()] for d, s in enumerate(secret[:4]))
    assert not any(is_secret for (d, _), is_secret in judged.items() if d >= 200)
