"""Language identification: held-out accuracy, and the order in which words and n-grams are asked."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import language_id


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet"))
    found = language_id.languages_of_documents(spark, sf_mid)
    rows = found.join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    assert len(rows) == docs.count()
    held = [r for r in rows if r["held_out"] and r["lang"] and any(c.isalpha() for c in r["text"] or "")]
    assert 0.1 * len(rows) < len(held) < 0.3 * len(rows)
    assert np.mean([r["lang_pred"] == r["lang"] for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


# The languages "x" and "y" are made up.
LEARNT = [(1, "aba abab aba", "x", 1.0), (2, "aba abab cc", "x", 1.0), (3, "zuzu zu zuzu zu cc cc", "y", 1.0), (4, None, "x", 1.0), (5, "qq qq", None, 1.0)]
ASKED = [(10, "ABA!", None, 0.0), (11, "Zuzuzu", None, 0.0), (12, None, "x", 0.0), (13, "", "x", 0.0), (14, "12 -- 3", "x", 0.0), (15, "cc", "x", 0.0),
         (16, "ж", "x", 0.0), (17, "zuzu " * 30_000, "x", 0.0), (10, "ABA!", None, 0.0), (None, "abab", "y", 0.0)]


def test_odd_texts(spark):
    frame = spark.createDataFrame(LEARNT + ASKED, "doc_id bigint, text string, lang string, score double")
    found = language_id.identify_languages(frame, F.col("doc_id") >= 10).collect()
    assert len(found) == len(LEARNT) + len(ASKED)
    predicted = {r["doc_id"]: r["lang_pred"] for r in found if r["doc_id"] != 16}
    assert predicted == {1: "x", 2: "x", 3: "y", 4: "und", 5: predicted[5], 10: "x", 11: "y", 12: "und", 13: "und", 14: "und", 15: "y", 17: "y",
                         None: "x"}
    assert language_id.identify_languages(frame.limit(0), F.lit(True)).count() == 0
    unlearnt = language_id.identify_languages(frame, F.lit(True)).collect()
    assert {(r["lang_pred"], r["score"]) for r in unlearnt} == {("und", 0.0)}


def test_words_come_before_n_grams():
    model = language_id.LanguageModel(["x", "y"], {"sun": np.array([9.0, 1.0]), "sum": np.array([1.0, 30.0])})
    x, y = np.frombuffer(model.scores("sun"))
    assert x > y
    # Unseen, but "_su" and "um_" are known: the longest known length decides.
    longest = [g for g in language_id.n_grams("sulum", 3) if g in model.grams[2]]
    assert longest == ["_su", "um_"] and not any(g in model.grams[3] for g in language_id.n_grams("sulum", 4))
    expected = sum(np.frombuffer(model.grams[2][g]) for g in longest) / 3
    assert np.frombuffer(model.scores("sulum")) == pytest.approx(expected)
    assert not np.frombuffer(model.scores("ж")).any()
