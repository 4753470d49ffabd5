"""Benchmark decontamination by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. To occur in a
document, a window must have all its shingles there, so it suffices to look
for one: the rarest over all documents. Documents are joined with the windows
on that prefix shingle; its place in the window says where the window would
start, which bounds the match by position and length, and the survivors are
compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import map_batches, read_documents, store, text_rows, texts_as_bytes
from tarmac.sources.tables import read_table

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# Characters of benchmark text indexed at once; this bounds what is broadcast.
BLOCK_CHARS = 16_000_000

# Lower-cases A-Z and turns every ASCII character that is neither letter nor digit into a space.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class WindowIndex:
    """The distinct windows of a block of items, found by one shingle each."""

    def __init__(self, items: list[tuple], window_words: int = WINDOW_WORDS):
        self.vocabulary: dict[bytes, int] = {}
        windows: dict[tuple, set] = defaultdict(set)
        for item_id, text in items:
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text)]
            size = min(window_words, len(ids))
            for at in range(len(ids) - size + 1 if ids else 0):
                windows[tuple(ids[at:at + size])].add(item_id)
        self.items = [sorted(i for i in ids if i is not None) for ids in windows.values()]
        self.lengths = np.array([len(w) for w in windows], dtype=np.int64)
        self.words = np.zeros((len(windows), window_words), dtype=np.int32)
        for row, window in enumerate(windows):
            self.words[row, :len(window)] = window
        self.widths = np.minimum(self.lengths, SHINGLE_WORDS)
        # Per shingle width: the sorted codes of the windows' shingles and how often documents have them.
        self.codes = {int(k): np.unique(np.concatenate([self.shingles(self.words[r, :self.lengths[r]], k)[1]
                                                        for r in np.flatnonzero(self.widths == k)]))
                      for k in np.unique(self.widths)}
        self.prefixes: dict[int, tuple] = {}

    def ids_of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words))

    def shingles(self, ids: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and codes of the shingles made only of benchmark words."""
        size = len(ids) - width + 1
        if size <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        known = ids[:size] > 0
        for i in range(1, width):
            known &= ids[i:size + i] > 0
        places = np.flatnonzero(known)
        codes = np.zeros(len(places), dtype=np.int64)
        for i in range(width):
            codes = codes * (len(self.vocabulary) + 1) + ids[places + i]
        return places, codes

    def found(self, ids: np.ndarray, width: int, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the shingles that are in the sorted codes ``among``, and their index there."""
        places, codes = self.shingles(ids, width)
        at = np.minimum(np.searchsorted(among, codes), len(among) - 1)
        same = among[at] == codes
        return places[same], at[same]

    def choose_prefixes(self, counts: dict[int, np.ndarray]) -> None:
        """Pick each window's rarest shingle; ``counts`` are corpus frequencies aligned with ``codes``."""
        for width, codes in self.codes.items():
            chosen = []
            for row in np.flatnonzero(self.widths == width):
                places, own = self.shingles(self.words[row, :self.lengths[row]], width)
                frequency = counts[width][np.searchsorted(codes, own)]
                best = int(np.lexsort((places, own, frequency))[0])
                chosen.append((own[best], row, places[best]))
            table = np.array(sorted(chosen), dtype=np.int64)
            prefix, first = np.unique(table[:, 0], return_index=True)
            self.prefixes[width] = (prefix, np.append(first, len(table)), table[:, 1], table[:, 2])

    def search(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(window, start) of every occurrence of a window in a text given as word ids."""
        hits = []
        for width, (prefix, first, rows, offsets) in self.prefixes.items():
            places, at = self.found(ids, width, prefix)
            if not len(places):
                continue
            many = first[at + 1] - first[at]
            entry = np.repeat(first[at] - np.cumsum(many) + many, many) + np.arange(many.sum())
            row, start = rows[entry], np.repeat(places, many) - offsets[entry]
            inside = (start >= 0) & (start + self.lengths[row] <= len(ids))
            row, start = row[inside], start[inside]
            for i in range(self.words.shape[1]):
                here = i < self.lengths[row]
                same = ~here | (ids[np.minimum(start + i, len(ids) - 1)] == self.words[row, i])
                row, start = row[same], start[same]
            hits.append((row, start))
        if not hits:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([h[0] for h in hits]), np.concatenate([h[1] for h in hits])


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open intervals as disjoint ones in order."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.append(True, starts[1:] > reach[:-1])
    return starts[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


def _count_shingles(index):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        totals = {k: np.zeros(len(codes), np.int64) for k, codes in own.codes.items()}
        for batch in batches:
            for text in texts_as_bytes(batch["text"]):
                ids = own.ids_of(words_of(text))
                for k, codes in own.codes.items():
                    np.add.at(totals[k], own.found(ids, k, codes)[1], 1)
        for k, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch([pa.array(np.full(len(seen), k, np.int32)), pa.array(seen),
                                   pa.array(counts[seen])], ["width", "at", "n"])
    return count


def _search_documents(index):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for batch in batches:
            sizes, hits, items = [], [], []
            for text, old, known in zip(texts_as_bytes(batch["doc"].field("text")), batch["hits"].to_pylist(),
                                        batch["items"].to_pylist(), strict=True):
                words = words_of(text)
                rows, starts = own.search(own.ids_of(words))
                sizes.append(len(words))
                if len(rows):
                    before = np.array([(h["from"], h["to"]) for h in old], np.int64).reshape(-1, 2)
                    begin, end = _merged(np.append(starts, before[:, 0]),
                                         np.append(starts + own.lengths[rows], before[:, 1]))
                    old = [{"from": b, "to": e} for b, e in zip(begin.tolist(), end.tolist(), strict=True)]
                    known = sorted(set(known).union(*(own.items[r] for r in np.unique(rows))))
                hits.append(old)
                items.append(known)
            found = {"n_words": pa.array(sizes, pa.int64()), "hits": pa.array(hits, batch.schema.field("hits").type),
                     "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.record_batch([found.get(n, batch[n]) for n in batch.schema.names], batch.schema.names)
    return search


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document (doc, n_words, hits, items): the word ranges that benchmark windows cover.

    ``doc`` holds the document's own columns, so they can't clash with the others. ``hits`` are disjoint ranges [from, to) of word positions, ``items`` the
    ids of the items with an occurring window, as sorted strings. An item
    shorter than a window is one window; an item without words has none.
    Items without an id still count as hits but are not listed. A null text
    has no words. A benchmark longer than ``BLOCK_CHARS`` is searched block by
    block, so no more than a block is ever broadcast.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text")).filter("text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_CHARS))
    state = docs.select(F.struct(*docs.columns).alias("doc"), F.lit(0).cast("bigint").alias("n_words"),
                        F.expr("cast(array() as array<struct<`from`:bigint,`to`:bigint>>)").alias("hits"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema)
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = WindowIndex([(r["item_id"], r["text"].encode()) for r in own], window_words)
        shipped = spark.sparkContext.broadcast(index)
        counts = {k: np.zeros(len(codes), np.int64) for k, codes in index.codes.items()}
        if index.codes:
            seen = map_batches(docs.select("text"), _count_shingles(shipped), "width int, at bigint, n bigint")
            for row in seen.groupBy("width", "at").agg(F.sum("n").alias("n")).collect():
                counts[row["width"]][row["at"]] = row["n"]
        index.choose_prefixes(counts)
        state = map_batches(state, _search_documents(spark.sparkContext.broadcast(index)), schema)
        if block + 1 < blocks:
            state = store(state)
    return state


def contamination(docs: DataFrame, benchmark: DataFrame, min_percent: int = 5) -> DataFrame:
    """One row per document: its columns in ``doc``, words hit, items found and whether it is contaminated.

    A document is contaminated when at least ``min_percent`` percent of its
    words lie inside an occurrence of a benchmark window.
    """
    hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, h: n + h["to"] - h["from"])
    return benchmark_hits(docs, benchmark).select("doc", "n_words", hit.alias("n_hit"), "items").select(
        "doc", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= min_percent * F.col("n_words"))).alias("contaminated"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document held against every benchmark item."""
    found = contamination(text_rows(read_documents(spark, folder)), read_table(spark, folder, "benchmark"))
    return found.select("doc.doc_id", *found.columns[1:])


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    return contamination(docs, benchmark).filter(~F.col("contaminated")).select("doc.*")
