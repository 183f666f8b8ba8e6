"""The whole document pipeline on the smallest tables."""

import os
import random

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizer files")
def test_each_stage_keeps_columns_and_last_gives_tokens(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    result = corpus_pipeline.run(spark, tables)
    assert result.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert 0 < result.count() < docs.count()
    assert result.join(docs, "doc_id", "left_anti").count() == 0


def test_stages_on_odd_rows(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))  # made-up words
    text, long, item = prose(80), prose(150_000), prose(30)
    texts = {1: None, 2: "", 3: " \n", 4: text, 5: text.replace(" ", "  "), 6: text + " more", 7: long, 8: long, 9: prose(40) + " " + item + " " + prose(40), 10: "one", 11: prose(60)}
    docs = spark.createDataFrame([(d, t, None if d % 2 else "en", None, None) for d, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(4, 1, 0), (10, 0, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = {name: {r.doc_id for r in stages[name](spark, docs, str(tmp_path)).select("doc_id").collect()} for name in list(stages)[:4]}
    assert kept["toxicity"] == set(texts)  # one kind of label trains nothing
    assert kept["exact duplicates"] == {1, 3, 4, 6, 7, 9, 10, 11}
    assert len(kept["near duplicates"] & {4, 5, 6}) == 1 and len(kept["near duplicates"] & {7, 8}) == 1 and {9, 10, 11} <= kept["near duplicates"]
    assert kept["benchmark texts"] == set(texts) - {9}
    empty = docs.where("false")
    assert all(stages[name](spark, empty, str(tmp_path)).count() == 0 for name in list(stages)[:4])
