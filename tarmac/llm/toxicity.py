"""Toxicity severity by ordinal regression over sparse text features.

A cumulative-link model predicts a document's severity grade: for each
threshold between grades, the log-odds of lying above it are the sum of the
weights of the document's words minus the threshold. All thresholds share the
weights. The model is fitted on a bounded sample of labelled documents and
scores every document with its expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import map_batches, read_documents, text_rows
from tarmac.llm.decontaminate import words_of
from tarmac.sources.tables import read_table

# Most labelled documents the model is fitted on, chosen by a hash of their ids.
SAMPLE_DOCUMENTS = 20_000
# A word must be in this many sampled documents to become a feature.
MIN_DOCUMENTS = 4


def features(text: str | None) -> set[int]:
    """32-bit hashes of the distinct lower-cased words of a text."""
    return set(map(crc32, set(words_of((text or "").lower().encode()))))


@dataclass
class OrdinalModel:
    """Word weights shared by ascending thresholds; grade k lies between thresholds k-1 and k."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def above(self, text: str | None) -> np.ndarray:
        """The probability that the grade exceeds each threshold."""
        score = sum(self.weights[w] for w in features(text) & self.weights.keys())
        return 1 / (1 + np.exp(np.clip(self.thresholds - score, -50, 50)))


@dataclass
class WordTable:
    """Which sampled documents hold which words, as parallel arrays, and the words' hashes."""

    rows: np.ndarray
    cols: np.ndarray
    hashes: np.ndarray
    documents: int

    @classmethod
    def of(cls, hashes: np.ndarray, sizes: np.ndarray) -> WordTable:
        words, cols = np.unique(hashes, return_inverse=True)
        return cls(np.repeat(np.arange(len(sizes)), sizes), cols, words, len(sizes))

    def counts(self, weight: np.ndarray | None = None) -> np.ndarray:
        """Documents that hold each word, or the sum of their weights."""
        return np.bincount(self.cols, None if weight is None else weight[self.rows], minlength=len(self.hashes))

    def only(self, kept: np.ndarray) -> WordTable:
        """The table of the flagged words."""
        entries = kept[self.cols]
        return WordTable(self.rows[entries], (np.cumsum(kept) - 1)[self.cols[entries]], self.hashes[kept], self.documents)


def severity_grades(table: WordTable, toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 2 from yes-or-no labels: how much of a toxic text's vocabulary is toxic.

    A word is toxic when nearly all documents that hold it are. Toxic texts
    with more of them than the median toxic text are graded 2, the others 1.
    """
    held, bad = table.counts(), table.counts(toxic.astype(float))
    marked = (held >= MIN_DOCUMENTS) & (bad >= 0.9 * held)
    amount = np.bincount(table.rows, marked[table.cols], minlength=len(toxic))
    return np.where(toxic > 0, 1 + (amount > np.median(amount[toxic > 0])), 0) if toxic.any() else toxic * 0


def fit_ordinal(table: WordTable, grades: np.ndarray, l1: float = 2e-4, steps: int = 200) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty on the weights, by accelerated proximal gradient steps.

    Grades are integers from 0. Where all are alike nothing can be learnt, and
    the model gives every document grade 0.
    """
    top = int(grades.max(initial=0))
    if top == 0 or grades.min() == top:
        return OrdinalModel({}, np.full(max(top, 1), 50.0))
    held, bad, share = table.counts(), table.counts((grades > 0).astype(float)), (grades > 0).mean()
    # Words that toxic documents hold clearly more or less often than chance would have it.
    surprise = np.abs(bad - held * share) / np.sqrt(held * share * (1 - share))
    own = table.only((held >= MIN_DOCUMENTS) & (surprise >= 4))
    levels, at, size = np.arange(top), np.arange(len(grades)), len(grades)
    above = np.clip((grades[:, None] > levels).mean(axis=0), 1e-6, 1 - 1e-6)
    theta = np.log((1 - above) / above)
    weight = np.zeros(len(own.hashes))
    look_w, look_t, pace = weight, theta, 1.0
    # No document's score moves faster than this step allows.
    rate = 4.0 / (1 + np.bincount(own.rows, minlength=size).max())
    for _ in range(steps):
        score = np.bincount(own.rows, look_w[own.cols], minlength=size)
        # Column g is the chance of grade g or more; a document's own grade lies between two of them.
        reach = np.ones((size, top + 2))
        reach[:, 1:-1] = 1 / (1 + np.exp(np.clip(look_t - score[:, None], -50, 50)))
        reach[:, -1] = 0
        slope = reach * (1 - reach)
        likely = np.maximum(reach[at, grades] - reach[at, grades + 1], 1e-12)
        lower, upper = slope[at, grades] / likely, slope[at, grades + 1] / likely
        grad_w = own.counts(upper - lower) / size
        grad_t = (np.bincount(grades, lower, top + 1)[1:] - np.bincount(grades, upper, top + 1)[:-1]) / size
        new_w = look_w - rate * size * share * grad_w / max(1.0, size * share * rate)
        new_w = np.sign(new_w) * np.maximum(np.abs(new_w) - l1, 0)
        new_t = np.maximum.accumulate(look_t - grad_t)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        push = (pace - 1) / next_pace
        look_w, look_t = new_w + push * (new_w - weight), np.maximum.accumulate(new_t + push * (new_t - theta))
        weight, theta, pace = new_w, new_t, next_pace
    return OrdinalModel({int(h): float(w) for h, w in zip(own.hashes, weight, strict=True) if w}, theta)


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [sorted(features(t)) for t in batch["text"].to_pylist()]
        yield pa.record_batch([batch["toxic"].cast(pa.int32()), pa.array(words, pa.list_(pa.int64()))],
                              ["toxic", "words"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> OrdinalModel:
    """Fit on at most ``sample`` labelled documents; null labels and repeated ids are left out."""
    chosen = (labels.select("doc_id", "toxic").dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # The sample's size bounds this broadcast and what the driver receives.
    rows = map_batches(text_rows(docs).join(F.broadcast(chosen), "doc_id").select("toxic", "text"),
                       _hash_words, "toxic int, words array<bigint>").toArrow()
    words = rows["words"].combine_chunks()
    table = WordTable.of(words.flatten().to_numpy(), words.value_lengths().to_numpy())
    toxic = rows["toxic"].to_numpy()
    return fit_ordinal(table, severity_grades(table, toxic))


def score_toxicity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """Each document's columns in ``doc``, its expected severity and the chance that it is toxic at all.

    A null or empty text has no words and gets the model's base rates.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = [model.above(t) for t in batch["doc"].field("text").to_pylist()]
            yield pa.record_batch([batch["doc"], pa.array([float(a.sum()) for a in above], pa.float64()),
                                   pa.array([float(a[0]) for a in above], pa.float64())],
                                  ["doc", "severity", "toxic_probability"])

    packed = docs.select(F.struct(*docs.columns).alias("doc"))
    return map_batches(packed, score, f"doc {packed.schema['doc'].dataType.simpleString()}, "
                                      "severity double, toxic_probability double")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity (0 to 2) of every document, and whether it is more likely toxic than not."""
    docs = text_rows(read_documents(spark, folder))
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc.doc_id", "severity", "toxic_probability", (F.col("toxic_probability") >= 0.5).alias("toxic"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents more likely clean than toxic, with all their columns."""
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.filter("toxic_probability < 0.5").select("doc.*")
