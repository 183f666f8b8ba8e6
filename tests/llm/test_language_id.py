"""Language identification: codewords, accuracy on held-out documents, and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens.llm.language_id import LanguageCodes, codewords, fit_languages, identify

SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.mark.parametrize("n", [2, 3, 4, 6, 7, 30])
def test_codewords_differ_and_every_bit_splits(n):
    codes = codewords(n)
    apart = [(codes[i] != codes[j]).sum() for i in range(n) for j in range(i)]
    assert min(apart) >= codes.shape[1] / 2
    assert (abs(codes.sum(axis=0)) < n).all()


def test_decoding_corrects_a_wrong_bit():
    codes = codewords(4)
    margins = codes[2] * 30.0
    margins[1] *= -0.5
    best, _ = LanguageCodes(list("abcd"), codes, np.zeros((7, 1))).decode(margins[None, :])
    assert best[0] == 2


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 4 == 1
    found = identify(docs.where(held_out), fit_languages(docs.where(~held_out))).join(docs, "doc_id")
    right, total = found.agg(F.count_if(F.col("lang_pred") == F.col("lang")), F.count("lang")).first()
    assert total > 200 and right / total > 0.98


def test_odd_rows(spark):
    # Made-up texts in two invented languages.
    known = [(i, "zaba duna zab " * 5, "aa", "") for i in range(5)] + [(i, "Quill Éfforp quill" * 5, "bb", "") for i in range(5)] + [(9, None, "aa", ""), (9, "duna", None, "")]
    texts = {1: None, 2: "", 3: "12 !? 34", 4: "ZABA DUNA", 5: "quill éfforp " * 200_000, 6: "duna zab", 7: "東京"}
    model = fit_languages(spark.createDataFrame(known, SCHEMA))
    rows = spark.createDataFrame([(i, t, None, "x") for i, t in texts.items()] + [(6, texts[6], None, None)], SCHEMA)
    found = [(r.doc_id, r.lang_pred) for r in identify(rows, model).collect()]
    assert sorted(found)[:7] == [(1, "und"), (2, "und"), (3, "und"), (4, "aa"), (5, "bb"), (6, "aa"), (6, "aa")]
    none = spark.createDataFrame([], SCHEMA)
    assert fit_languages(none) is None and not identify(none, model).collect()
    assert {(r.lang_pred, r.score, r.ambiguous) for r in identify(rows, None).collect()} == {("und", 0.0, True)}
