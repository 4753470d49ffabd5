"""Mixing a corpus to target weights by iterative proportional fitting.

Every document belongs to a cell: its source, language and topic. The tokens
per cell are raked: scaled so that the totals per source meet their targets,
then those per language, then those per topic, and round again until all hold
at once. A document is then sampled with the probability that turns its cell's
tokens into the raked amount, and repeated where that is more than the cell has.

Topics are clusters of documents with like words, fitted on all documents.
Only the clusters' centres and the cells' token totals reach the driver, where
the raking runs on arrays; the number of cells is bounded by the sources,
languages and topics there are, and checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import map_batches, read_documents, store, texts_as_bytes
from tarmac.llm.decontaminate import words_of

MARGINS = ("source", "lang", "topic")
TOPICS = 8
# Words are told apart by their hash, so that rare ones count too.
BUCKETS = 1 << 14
# Documents among which the centres start, before all documents move them.
START_SAMPLE = 3_000
# The centres have settled when a pass adds no more than this share to the documents' likeness to them.
SETTLED = 2e-4
# Targets follow the shares found, raised to this power: below 1, small groups gain.
TEMPERING = 0.7
# Tokens sampled, as a share of all.
SAMPLE_SHARE = 0.5
TOLERANCE = 1e-5
MOST_SWEEPS = 500
# Combinations of source, language and topic that the driver holds and every task gets.
MOST_CELLS = 1_000_000
# Stands for a null source or language among their names. Not "\0", at which pandas ends a text.
_NULL = "\x01none"


class TopicModel:
    """Spherical k-means centres over hashed words, each weighted by how few documents have it."""

    def __init__(self, rarity: np.ndarray, centres: np.ndarray):
        # One row per word and one column per centre, so that a word's values lie together.
        self.rarity, self.centres = rarity.astype(np.float32), centres.astype(np.float32)

    def vectors(self, rows: HashedWords) -> np.ndarray:
        """The weight of each of the rows' words, so that every document has length 1."""
        weights = np.log1p(rows.counts.astype(np.float32)) * self.rarity[rows.words]
        lengths = np.sqrt(np.bincount(rows.document, weights * weights, rows.size)).astype(np.float32)
        return weights / lengths[rows.document]

    def topics(self, rows: HashedWords, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centre of each document and how like it is (the cosine); -1 and 0 for one without words."""
        topics, likeness = np.full(rows.size, -1), np.zeros(rows.size, np.float32)
        held = np.flatnonzero(np.diff(rows.ends))
        if self.centres.shape[1] and len(held):
            values = self.centres[rows.words]
            values *= weights[:, None]
            sums = np.add.reduceat(values, rows.ends[held], axis=0)
            topics[held], likeness[held] = np.argmax(sums, axis=1), sums.max(axis=1)
        return topics, likeness

    def sums(self, rows: HashedWords) -> np.ndarray:
        """The sum of the documents nearest to each centre; one more row begins with the likeness of all to their centres."""
        weights = self.vectors(rows)
        topics, likeness = self.topics(rows, weights)
        size = self.centres.shape[1]
        sums = np.bincount(topics[rows.document] * BUCKETS + rows.words, weights, (size + 1) * BUCKETS).reshape(-1, BUCKETS)
        sums[size, 0] = likeness.sum(dtype=float)
        return sums

    def moved(self, sums: np.ndarray) -> tuple[TopicModel, float]:
        """The model with its centres amid their documents, and how like their centres the documents were before."""
        lengths = np.linalg.norm(sums[:-1], axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums[:-1] / np.maximum(lengths, 1e-12), self.centres.T)
        return TopicModel(self.rarity, centres.T), float(sums[-1, 0])


class HashedWords:
    """The distinct hashed words of some documents, one after another, and how often each occurs."""

    def __init__(self, batch: pa.RecordBatch | pa.Table):
        words = batch["words"].to_pylist()
        self.size = len(words)
        self.ends = np.cumsum([0, *(len(w) // 2 for w in words)])
        self.words = np.frombuffer(b"".join(words), "<u2")
        self.counts = np.frombuffer(b"".join(batch["counts"].to_pylist()), "<u2")
        self.document = np.repeat(np.arange(self.size), np.diff(self.ends))


def with_words(docs: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each document's columns (all, or those named) in ``doc``, its hashed words with their counts, and its number of words.

    Words and counts are 16-bit numbers; a count beyond them stays at the largest. A null text has no words.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = texts_as_bytes(batch["text"])
            found = [np.unique(np.fromiter(map(crc32, words_of(t)), np.uint32).astype(np.uint16) % BUCKETS, return_counts=True) for t in texts]
            yield pa.record_batch([batch["doc"], pa.array([w.astype("<u2").tobytes() for w, _ in found], pa.binary()),
                                   pa.array([np.minimum(n, 65_535).astype("<u2").tobytes() for _, n in found], pa.binary()),
                                   pa.array([len(t.split()) for t in texts], pa.int64())], ["doc", "words", "counts", "n_tokens"])

    packed = docs.select(F.struct(*(columns or docs.columns)).alias("doc"), "text")
    kind = packed.schema["doc"].dataType.simpleString()
    return map_batches(packed, describe, f"doc {kind}, words binary, counts binary, n_tokens bigint")


def _summed(rows: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """The sum over all rows of the arrays that ``partial`` makes of each batch; its rows are added up apart."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partial(b) for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array([t.astype("<f4").tobytes() for t in total], pa.binary())],
                                  ["part", "total"])

    def of_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, total in zip(batch["part"].to_pylist(), batch["total"].to_pylist(), strict=True):
                totals[part] = totals.get(part, 0) + np.frombuffer(total, "<f4").astype(float)
        yield pa.record_batch([pa.array(totals, pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                              ["part", "total"])

    schema = "part int, total binary"
    found = map_batches(map_batches(rows, of_task, schema).repartition("part"), of_all, schema).collect()
    return np.array([np.frombuffer(r["total"]) for r in sorted(found, key=lambda r: r["part"])]) if found else None


def fit_topics(rows: DataFrame, topics: int = TOPICS) -> TopicModel:
    """Fit on all documents, given with their hashed words; a few of them only tell where the centres start."""
    rows = rows.filter("n_tokens > 0 and length(words) > 0").select("doc.doc_id", "words", "counts")
    held = _summed(rows.select("words", "counts"), lambda b: np.stack([
        np.bincount(HashedWords(b).words, minlength=BUCKETS), np.full(BUCKETS, b.num_rows)]).astype(float))
    if held is None:
        return TopicModel(np.zeros(BUCKETS), np.zeros((BUCKETS, 0)))
    model = TopicModel(np.log((held[1] + 1) / np.maximum(held[0], 1)), np.zeros((BUCKETS, 0)))
    few = HashedWords(rows.select("words", "counts", F.xxhash64("doc_id").alias("draw")).orderBy(
        "draw", "words", "counts").limit(START_SAMPLE).toArrow())
    weights, rng = model.vectors(few), np.random.default_rng(7)
    far = np.ones(few.size)
    while model.centres.shape[1] < topics and far.sum() > 1e-6:
        # Next a text drawn by how little it is like any centre so far.
        own = few.document == rng.choice(few.size, p=far / far.sum())
        centre = np.bincount(few.words[own], weights[own], BUCKETS)
        model = TopicModel(model.rarity, np.append(model.centres, centre[:, None], axis=1))
        unlike = 1 - np.bincount(few.document, weights * centre[few.words], few.size)
        far = np.minimum(far, np.where(unlike > 1e-6, unlike, 0))
    model = _settle(model, lambda m: m.sums(few))

    def over_all(m: TopicModel) -> np.ndarray:
        shipped = rows.sparkSession.sparkContext.broadcast(m)
        return _summed(rows.select("words", "counts"), lambda b: shipped.value.sums(HashedWords(b)))

    return _settle(model, over_all)


def _settle(model: TopicModel, sums: Callable[[TopicModel], np.ndarray]) -> TopicModel:
    """Moves the centres until another pass no longer brings the documents noticeably closer to them."""
    before = 0.0
    while True:
        model, likeness = model.moved(sums(model))
        if likeness <= before * (1 + SETTLED):
            return model
        before = likeness


def with_topic(rows: DataFrame, model: TopicModel) -> DataFrame:
    """The rows of ``with_words`` with each document's topic instead of its words."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = HashedWords(batch)
            topics, _ = shipped.value.topics(words, shipped.value.vectors(words))
            yield pa.record_batch([batch["doc"], pa.array(topics, pa.int32()), batch["n_tokens"]], ["doc", "topic", "n_tokens"])

    shipped = rows.sparkSession.sparkContext.broadcast(model)
    kind = rows.schema["doc"].dataType.simpleString()
    return map_batches(rows, assign, f"doc {kind}, topic int, n_tokens bigint")


def tempered_targets(cells: pd.DataFrame, margin: str, power: float = TEMPERING) -> pd.Series:
    """Tokens wanted per value of a margin, in proportion to the tokens found, raised to a power."""
    found = cells.groupby(margin)["n_tokens"].sum().astype(float)
    tempered = found.where(found == 0, found ** power)
    return tempered * (found.sum() / max(tempered.sum(), 1.0))


def weighted_targets(cells: pd.DataFrame, margin: str, weights: dict[str | None, float]) -> pd.Series:
    """Tokens wanted per value of a margin by given weights; values without a weight, or without tokens, get none."""
    found = cells.groupby(margin)["n_tokens"].sum().astype(float)
    named = pd.Series({_NULL if value is None else value: float(w) for value, w in weights.items()})
    wanted = named.reindex(found.index).fillna(0.0).where(found > 0, 0.0)
    return wanted * (found.sum() / max(wanted.sum(), 1e-300))


def nested_targets(cells: pd.DataFrame, outer: pd.Series, power: float = TEMPERING) -> pd.Series:
    """Tokens wanted per (language, topic): each language's target, split among its topics.

    Topics mostly keep to one language, so targets for topics alone would contradict those for languages.
    """
    found = cells.groupby("lang_topic").agg(lang=("lang", "first"), n=("n_tokens", "sum"))
    tempered = found["n"].where(found["n"] == 0, found["n"].astype(float) ** power)
    sums = tempered.groupby(found["lang"]).transform("sum")
    return tempered / sums.where(sums > 0, 1.0) * found["lang"].map(outer)


def rake(cells: pd.DataFrame, targets: dict[str, pd.Series], tolerance: float = TOLERANCE) -> np.ndarray:
    """Tokens per cell, scaled until each margin's totals meet its targets.

    ``targets`` maps a margin column to the tokens wanted per value; values
    without a target get nothing. Where the targets contradict each other, as
    when a source has texts in one language only, those of the last margin
    are met and the others approached.
    """
    tokens = cells["n_tokens"].to_numpy(float)
    groups = {m: cells[m].astype("category").cat for m in targets}
    wanted = {m: targets[m].reindex(g.categories).fillna(0.0).to_numpy(float) for m, g in groups.items()}
    codes = {m: g.codes.to_numpy() for m, g in groups.items()}
    for _ in range(MOST_SWEEPS):
        off = 0.0
        for m, code in codes.items():
            sums = np.bincount(code, tokens, len(wanted[m]))
            factor = np.divide(wanted[m], sums, out=np.zeros(len(sums)), where=sums > 0)
            off = max(off, np.abs(factor - 1, where=wanted[m] > 0, out=np.zeros(len(factor))).max(initial=0))
            tokens = tokens * factor[code]
        # A sweep that changes nothing by more than this leaves every margin at its target.
        if off <= tolerance:
            break
    return tokens


def sampling_plan(docs: DataFrame, share: float = SAMPLE_SHARE, seed: int = 7, columns: Sequence[str] | None = None,
                  weights: dict[str, dict[str | None, float]] | None = None) -> DataFrame:
    """Each document's columns (all, or those named) in ``doc`` with topic, n_tokens, probability, weight, copies and ``sampled``.

    ``weights`` may give target weights for ``source`` and ``lang``, each by
    value; a margin without any follows the shares found, tempered.
    Null sources and languages are groups of their own. A cell that would need
    more tokens than it has is taken whole, and its documents' weight above 1
    makes up for the rest: ``copies`` is the weight, rounded up or down at
    random so that it is met on average. Documents without tokens are never
    sampled. The draw is a hash of doc_id, so a rerun samples the same documents.
    """
    rows = store(with_words(docs, columns))
    model = fit_topics(rows)
    described = with_topic(rows, model)
    narrow = with_topic(rows.select(F.struct("doc.source", "doc.lang").alias("doc"), "words", "counts", "n_tokens"), model)
    named = {"source": F.coalesce("doc.source", F.lit(_NULL)), "lang": F.coalesce("doc.lang", F.lit(_NULL)), "topic": F.col("topic")}
    found = narrow.select(*[c.alias(m) for m, c in named.items()], "n_tokens").groupBy(*MARGINS).agg(
        F.sum("n_tokens").alias("n_tokens")).limit(MOST_CELLS + 1).toPandas()
    if len(found) > MOST_CELLS:
        raise ValueError(f"more than {MOST_CELLS} combinations of source, language and topic; group the sources first")
    found["lang_topic"] = found["lang"] + "/" + found["topic"].astype(str)
    sources, languages = (weighted_targets(found, m, weights[m]) if m in (weights or {}) else tempered_targets(found, m)
                          for m in ("source", "lang"))
    raked = rake(found, {"source": sources, "lang": languages,
                         "lang_topic": nested_targets(found, languages)})
    found["wanted"] = share * np.divide(raked, found["n_tokens"], out=np.zeros(len(found)), where=found["n_tokens"] > 0)
    rates = F.broadcast(docs.sparkSession.createDataFrame(
        pa.Table.from_pandas(found[[*MARGINS, "wanted"]].rename(columns={m: f"cell_{m}" for m in MARGINS}),
                             preserve_index=False),
        "cell_source string, cell_lang string, cell_topic int, wanted double"))
    on = reduce(lambda a, b: a & b, [c == F.col(f"cell_{m}") for m, c in named.items()])
    draw = (F.pmod(F.xxhash64("doc.doc_id", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53)))
    return (described.join(rates, on, "left")
            .select("doc", "topic", "n_tokens", F.least("wanted", F.lit(1.0)).alias("probability"),
                    F.greatest("wanted", F.lit(1.0)).alias("weight"),
                    F.when(F.col("n_tokens") > 0, F.floor("wanted").cast("int") + (draw < F.col("wanted") % 1).cast("int"))
                    .otherwise(0).alias("copies"))
            .withColumn("sampled", F.col("copies") > 0))


def mixture_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampling probability, and whether it is in the mixture."""
    return sampling_plan(read_documents(spark, folder), columns=["doc_id", "source", "lang"]).select(
        "doc.doc_id", "doc.source", "doc.lang", "topic", "n_tokens", "probability", "weight", "sampled")


def sampled_mixture(docs: DataFrame, share: float = SAMPLE_SHARE,
                    weights: dict[str, dict[str | None, float]] | None = None) -> DataFrame:
    """The sampled documents with all their columns, those of scarce cells repeated by their weight.

    ``weights`` are target weights as in ``sampling_plan``.
    """
    drawn = sampling_plan(docs, share, weights=weights).filter("sampled")
    return drawn.select("doc", F.explode(F.array_repeat(F.lit(True), F.col("copies")))).select("doc.*")
