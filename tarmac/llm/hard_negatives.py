"""Hard negatives for contrastive training, mined by a secondary sort of pair scores.

An anchor's positives are the rows most like it among those with its label.
Its hard negatives for a positive are rows of other labels whose score lies in
a window below the positive's. Pairs are keyed by (anchor, falling score, id),
dealt out by anchor and sorted within partitions. One pass over the sorted
pairs then finds everything: a positive opens its window, later negatives fall
into the windows that are open, and full or passed windows take no more. No
task holds an anchor's pairs.

Anchors meet all rows in blocks. A block passes on only pairs that can matter:
its best positives, and for each window its best negatives. What the best rows
of all blocks leave out can't be among the best rows of all.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import map_batches, store
from tarmac.sources.tables import read_table

POSITIVES = 5
NEGATIVES = 10
# The window for negatives, in percent of the positive's score.
LOWEST, HIGHEST = 30, 90
# Rows, and anchors, of one block; scores held at once.
BLOCK_ROWS = 50_000
HELD_SCORES = 2_000_000
_LEAST = np.iinfo(np.int64).min


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled up with zeros."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    filled = np.zeros((len(vectors), width), np.int64)
    filled[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return filled


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits become the largest or smallest number there is."""
    bound = reduce(lambda a, b: a * b, (int(max(m.max(initial=0), -m.min(initial=0))) for m in (anchors, rows)), max(rows.shape[1], 1))
    if bound < 1 << 53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    exact = anchors.astype(object) @ rows.T.astype(object)
    return np.clip(exact, _LEAST + 1, np.iinfo(np.int64).max).astype(np.int64)


def _best(scores: np.ndarray, allowed: np.ndarray, most: int) -> np.ndarray:
    """Marks the ``most`` highest allowed scores of each row of the table, the leftmost of equal ones."""
    scores = np.where(allowed, scores, _LEAST)
    if scores.shape[1] <= most:
        return allowed
    least = np.partition(scores, -most, axis=1)[:, -most, None]
    above = scores > least
    equal = (scores == least) & allowed
    return above | (equal & (np.cumsum(equal, axis=1) <= most - above.sum(axis=1, keepdims=True)))


def _pairs(choose, columns: dict[str, pa.DataType]):
    """A function of (rows, anchors) of one block that lists the pairs marked by ``choose``."""
    def of_block(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        width = max((max(t["vector"].combine_chunks().value_lengths().to_pylist(), default=0) for t in (rows, anchors)), default=0)
        vectors, others = _matrix(rows["vector"], width), _matrix(anchors["vector"], width)
        found: list[dict] = []
        step = max(1, HELD_SCORES // max(len(rows), 1))
        for at in range(0, len(anchors) if len(rows) else 0, step):
            some = anchors.slice(at, step)
            scores = _products(others[at:at + step], vectors)
            same = some["label"].to_numpy()[:, None] == rows["label"].to_numpy()
            of, row = np.nonzero(choose(some, rows, scores, same))
            found.append(pa.table({"anchor": some["row"].take(of), "anchor_id": some["vec_id"].take(of), "score": scores[of, row],
                                   "vec_id": rows["vec_id"].take(row)}))
        return pa.concat_tables(found) if found else pa.table({c: pa.array([], t) for c, t in columns.items()})
    return of_block


def _meet(rows: DataFrame, anchors: DataFrame, parts: int, blocks: int, choose) -> DataFrame:
    """All pairs of anchors and rows that ``choose`` marks, found in ``parts`` x ``blocks`` independent tasks."""
    part, block = (F.pmod(F.xxhash64("row"), F.lit(n)) for n in (parts, blocks))
    dealt = rows.select(part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), *rows.columns)
    met = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), block.alias("block"), *anchors.columns)
    kinds = dict.fromkeys(("anchor", "anchor_id", "score", "vec_id"), pa.int64())
    return (dealt.groupBy(F.col("part").cast("int"), F.col("block").cast("int"))
            .cogroup(met.groupBy(F.col("part").cast("int"), F.col("block").cast("int")))
            .applyInArrow(_pairs(choose, kinds), "anchor bigint, anchor_id bigint, score bigint, vec_id bigint"))


def _choose_positives(most: int):
    return lambda anchors, rows, scores, same: _best(
        scores, same & (anchors["row"].to_numpy()[:, None] != rows["row"].to_numpy()), most)


def _bounds(score: int) -> tuple[int, int]:
    """The lowest and the highest score in a positive's window."""
    return -(-LOWEST * score // 100), HIGHEST * score // 100


def _choose_negatives(most: int):
    def choose(anchors: pa.Table, rows: pa.Table, scores: np.ndarray, same: np.ndarray) -> np.ndarray:
        chosen = np.zeros(scores.shape, bool)
        positives = anchors["positives"].to_pylist()
        for i in range(max(map(len, positives), default=0)):
            # A window that ends before it begins takes nothing.
            low, high = np.array([_bounds(p[i]) if i < len(p) else (1, 0) for p in positives]).T[:, :, None]
            chosen |= _best(scores, ~same & (scores >= low) & (scores <= high), most)
        return chosen
    return choose


def _fill_windows(most: int):
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for of, anchor_id, score, kind, vec_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if of != anchor:
                    anchor, windows = of, []
                if kind == 0:
                    windows.append([vec_id, score, *_bounds(score), 0])
                    continue
                for window in windows:
                    positive_id, positive_score, low, high, taken = window
                    if taken < most and low <= score <= high:
                        window[4] += 1
                        found.append((anchor_id, positive_id, taken + 1, vec_id, positive_score, score))
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            kinds = [pa.int32() if n == "rank" else pa.int64() for n in names]
            columns = zip(*found, strict=True) if found else [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
    return fill


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """One row per anchor, positive and hard negative: the ids, the negative's rank, and both scores.

    ``vectors`` has vec_id, label and an integer ``vector``; ``is_anchor`` is a
    condition on it. Rows with a null in any of them take no part. Scores are inner products; higher
    ones come first, equal ones by vec_id. Repeated rows are rows of their own,
    also as anchors. Vectors of unequal length are compared as if the shorter had zeros at its end.
    """
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = store(vectors.filter(whole).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
        F.col("vector").cast("array<bigint>"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")))
    size, chosen = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks = max(1, -(-chosen // BLOCK_ROWS))
    # At least a task for each core; how rows are dealt out doesn't change the result.
    parts = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-size // BLOCK_ROWS))
    rows, anchors = rows.drop("is_anchor"), rows.filter("is_anchor").select(
        *[F.col(c).alias(c) for c in ("row", "vec_id", "label", "vector")])  # Named anew, as both frames meet again.

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id")
    best = store(_meet(rows, anchors, parts, blocks, _choose_positives(positives))
                 .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives).drop("place"))
    scores = best.groupBy("anchor").agg(F.collect_list("score").alias("positives"))
    candidates = _meet(rows, anchors.join(scores, anchors["row"] == scores["anchor"]).drop("anchor"), parts, blocks,
                       _choose_negatives(negatives))
    # A positive comes before negatives of the same score, so that its window is open for them.
    pairs = best.withColumn("kind", F.lit(0)).unionByName(candidates.withColumn("kind", F.lit(1)))
    keys = ["anchor", F.desc("score"), "kind", "vec_id"]
    return map_batches(pairs.select("anchor", "anchor_id", "score", "kind", "vec_id").repartition("anchor").sortWithinPartitions(*keys),
                       _fill_windows(negatives), "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
                                                 "positive_score bigint, negative_score bigint")


def mined_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding among all of them.

    Components become whole 256ths. Every seventh row counts as the next of the ten
    labels, which stands for labels given wrongly.
    """
    embeddings = read_table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = embeddings.filter(finite).select(
        "vec_id", F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
