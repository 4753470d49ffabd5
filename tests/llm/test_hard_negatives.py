"""Hard negatives against a plain search over all pairs, on vectors made up for the test."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, vector array<bigint>, row string, score int"


def expected(rows, is_anchor):
    found = []
    rows = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[2]]
    for i, (anchor, label, vector) in enumerate(rows):
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), vec_id, other != label)
                        for j, (vec_id, other, v) in enumerate(rows) if j != i)
        for positive, positive_id, _ in [s for s in scored if not s[2]][:5]:
            fitting = [s for s in scored if s[2] and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:10]
            found += [(anchor, positive_id, rank + 1, vec_id, -positive, -score) for rank, (score, vec_id, _) in enumerate(fitting)]
    return Counter(found)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hard_negatives, "HELD_SCORES", 500)
    rng = np.random.default_rng(4)
    # Small numbers make many ties, zero and negative scores among them.
    rows = [(i, int(rng.integers(0, 3)), rng.integers(-2, 4, 3).tolist()) for i in range(300)]
    rows += [(300, 1, [1]), (301, 1, []), (302, None, [1, 2, 3]), (303, 1, None), (304, 1, [None, 1, 1]), (310, 7, [2, 2, 2])]
    rows += rows[10:14] * 2 + [(400 + i, 2, [3, 3, 3]) for i in range(60)]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    found = hard_negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert Counter(map(tuple, found.collect())) == expected(rows, lambda i: i % 10 == 0)
    assert hard_negatives.hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_very_large_components_stay_exact():
    anchors, rows = np.array([[1 << 40, 1]]), np.array([[1 << 20, 3], [1 << 20, 2], [1 << 40, 0]])
    assert hard_negatives._products(anchors, rows).tolist() == [[(1 << 60) + 3, (1 << 60) + 2, (1 << 63) - 1]]


def test_embeddings_of_a_folder(spark, odd_dir):
    rows = []
    for r in spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet")).collect():
        whole = r["embedding"] is not None and all(x is not None and math.isfinite(x) for x in r["embedding"])
        label = r["label"] if r["label"] is None or r["vec_id"] % 7 else (r["label"] + 1) % 10
        rows.append((r["vec_id"], label, [math.floor(256 * x) for x in r["embedding"]] if whole else None))
    found = hard_negatives.mined_embeddings(spark, odd_dir).collect()
    assert found and Counter(map(tuple, found)) == expected(rows, lambda i: i % 100 == 0)
