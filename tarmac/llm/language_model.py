"""Scoring texts with a weighted backoff automaton learnt from the corpus.

The automaton reads a text word by word, from left to right. Its states are the
last two words read, the last word, and the common state. A state's arcs carry
the smoothed probabilities of the words seen after it. For any other word the
state's failure arc leads to the state that remembers one word less, and from
the common state, which has an arc for each word of the training texts, to an
arc that all unseen words share. The sum of the weights passed is the text's
log-probability.

The automaton grows with the corpus, so no task holds it whole. Documents are
dealt into blocks of bounded size. A block lists the arcs that its texts pass,
by hashed keys; the keys' ranges add up the counts of all blocks and return
them, which gives each block the part of the automaton that it walks through.
A block sends each range one row with all of its keys there, and none where it
has no key, so there are never more rows than keys.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tarmac.llm.common import map_batches, read_documents, store, texts_as_bytes

BLOCK_CHARS = 8_000_000
# Blocks' worth of keys that one range adds up.
BLOCKS_PER_RANGE = 2
# Taken from every word's count and given to what was never seen.
DISCOUNT = 0.6
# Sightings that a state's failure arc counts for, after one word and after two.
FAILURE_AFTER_ONE = 250.0
FAILURE_AFTER_TWO = 8.0
# Arc keys have this many bits more than the number of characters, so about one arc in 100,000 shares its count with another.
SPARE_BITS = 14
# Closes each text, and is the state before its first word; no word is empty.
END = b""


def tokens_of(text: bytes) -> list[bytes]:
    """Lower-cased words (A-Z only) between ASCII white space, then the end."""
    return [*text.lower().split(), END]


class SortedKeys:
    """A list of keys in sorted order, and the way back to the list's own order."""

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def restore(self, values: np.ndarray) -> np.ndarray:
        """Values listed by sorted key, in the list's own order."""
        own = np.empty_like(values)
        own[self.order] = values
        return own


def _mixed(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each arc from those of its state and word."""
    mixed = (state * np.uint64(0x9E3779B97F4A7C15) + word) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(32))


class TextArcs:
    """The words of a block's texts and the arcs between them, each distinct one numbered.

    ``pair`` numbers the arc from the last word to each word (the first follows
    the end of another text), ``triple`` that from the last two words to each
    word but a text's first. Keys of words have 64 bits, those of arcs ``arc_bits``.
    """

    def __init__(self, texts: list[bytes], arc_bits: int):
        numbers: defaultdict = defaultdict(count().__next__)
        end = numbers[END]
        tokens = [np.fromiter(map(numbers.__getitem__, tokens_of(t)), np.int64) for t in texts]
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.word = np.concatenate(tokens) if tokens else np.zeros(0, np.int64)
        del tokens
        self.before = np.append(end, self.word[:-1])[:len(self.word)]
        self.before[self.starts] = end
        self.n_words = len(numbers)
        hashes = np.fromiter(map(xxh64_intdigest, numbers), np.uint64, self.n_words)
        del numbers
        self.words = SortedKeys(hashes)

        pairs, self.pair = np.unique(self.before * self.n_words + self.word, return_inverse=True)
        source, target = np.divmod(pairs, self.n_words)
        pair_hashes = _mixed(hashes[source], hashes[target])
        self.n_pairs = len(pairs)

        self.inner = np.ones(len(self.word), bool)
        self.inner[self.starts] = False
        self.pair_before = self.pair[np.flatnonzero(self.inner) - 1]
        triples, self.triple = np.unique(self.pair_before * self.n_words + self.word[self.inner], return_inverse=True)
        source, target = np.divmod(triples, self.n_words)
        self.n_triples = len(triples)
        arcs = np.concatenate([pair_hashes, _mixed(pair_hashes[source], hashes[target])])
        self.arcs = SortedKeys(arcs >> np.uint64(64 - arc_bits))

    def counts(self, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences in the flagged texts, by sorted word key and by sorted arc key."""
        tokens = np.repeat(used, self.sizes)
        arcs = np.concatenate([np.bincount(self.pair[tokens], minlength=self.n_pairs),
                               np.bincount(self.triple[tokens[self.inner]], minlength=self.n_triples)])
        return np.bincount(self.word[tokens], minlength=self.n_words)[self.words.order], arcs[self.arcs.order]

    def walk(self, words: np.ndarray, arcs: np.ndarray, total: int) -> np.ndarray:
        """Log10 weight that each token adds, from the corpus's counts of words and arcs.

        Tokens are taken at once: the state that a word is read in depends on the
        words before it alone. A state never seen has only its failure arc, at no
        cost. Unseen words still lack the weight of the arc that they share.
        """
        pairs, triples = arcs[:self.n_pairs], arcs[self.n_pairs:]
        common = np.where(words > 0, (words - DISCOUNT) / max(total, 1), 1.0)
        weight = with_failure(pairs[self.pair], words[self.before], common[self.word], FAILURE_AFTER_ONE)
        weight[self.inner] = with_failure(triples[self.triple], pairs[self.pair_before], weight[self.inner], FAILURE_AFTER_TWO)
        return np.log10(weight)


def with_failure(passed: np.ndarray, state: np.ndarray, shorter: np.ndarray, failure: float) -> np.ndarray:
    """Probability of words in a state, from the counts of arc and state and the probability one state shorter."""
    return (passed + failure * shorter) / (state + failure)


def pack_counts(counts: np.ndarray) -> bytes:
    """Whole numbers as bytes, all lowest bytes first; the others are mostly zero and compress to next to nothing."""
    return counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_counts(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps from each to the next."""
    return pack_counts(np.diff(keys, prepend=np.uint64(0)).view(np.int64))


def unpack_keys(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_counts(packed).view(np.uint64), dtype=np.uint64)


def _cuts(keys: np.ndarray, bits: int, ranges: int) -> np.ndarray:
    """Where each range of equal width begins among sorted keys, and the keys' end."""
    borders = [-(-(r << bits) // ranges) for r in range(ranges)]
    return np.append(np.searchsorted(keys, np.array(borders, np.uint64)), len(keys))


def _list_arcs(ranges: int, arc_bits: int):
    def list_block(key: tuple, docs: pa.Table) -> pa.Table:
        """The block's keys and their counts in its training texts, one row per range of keys."""
        own = TextArcs(texts_as_bytes(docs["text"]), arc_bits)
        words, arcs = own.counts(~docs["held_out"].to_numpy())
        word_cuts, arc_cuts = _cuts(own.words.keys, 64, ranges), _cuts(own.arcs.keys, arc_bits, ranges)
        found = np.flatnonzero((np.diff(word_cuts) > 0) | (np.diff(arc_cuts) > 0))

        def packed(pack, values: np.ndarray, cuts: np.ndarray) -> pa.Array:
            return pa.array([pack(values[cuts[r]:cuts[r + 1]]) for r in found], pa.binary())

        return pa.table({"block": pa.array([key[0].as_py()] * len(found), pa.int64()), "range": pa.array(found.astype(np.int64)),
                         "words": packed(pack_keys, own.words.keys, word_cuts), "word_counts": packed(pack_counts, words, word_cuts),
                         "arcs": packed(pack_keys, own.arcs.keys, arc_cuts), "arc_counts": packed(pack_counts, arcs, arc_cuts)})
    return list_block


def _sums(keys: pa.Array, counts: pa.Array) -> tuple[pa.Array, int]:
    """Each row's counts replaced by those of all rows together, and how many keys have any."""
    lists = [unpack_keys(k.as_py()) for k in keys]
    ends = np.cumsum([len(k) for k in lists])[:-1]
    distinct, place = np.unique(np.concatenate(lists), return_inverse=True)
    del lists
    totals = np.zeros(len(distinct), np.int64)
    np.add.at(totals, place, np.concatenate([unpack_counts(c.as_py()) for c in counts]))
    return pa.array([pack_counts(totals[p]) for p in np.split(place, ends)], pa.binary()), int((totals > 0).sum())


def _add_up(key: tuple, rows: pa.Table) -> pa.Table:
    """For every block, its keys' counts over all blocks; the first row also brings the range's training words."""
    words, known = _sums(rows["words"], rows["word_counts"])
    arcs, _ = _sums(rows["arcs"], rows["arc_counts"])
    return pa.table({"block": rows["block"], "range": rows["range"], "word_counts": words, "arc_counts": arcs,
                     "new_words": pa.array([known] + [0] * (len(rows) - 1), pa.int64())})


def _score_block(total: int, arc_bits: int):
    def score(docs: pa.Table, ranges: pa.Table) -> pa.Table:
        own = TextArcs(texts_as_bytes(docs["text"]), arc_bits)
        ranges = ranges.sort_by("range")

        def joined(column: str) -> np.ndarray:
            return np.concatenate([np.zeros(0, np.int64), *(unpack_counts(c.as_py()) for c in ranges[column])])

        words, arcs = own.words.restore(joined("word_counts")), own.arcs.restore(joined("arc_counts"))

        def per_text(values: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(values, own.starts) if len(own.starts) else values)

        # The block's first row carries the number of words that its ranges brought.
        brought = np.zeros(len(docs), np.int64)
        brought[:1] = sum(ranges["new_words"].to_pylist())
        return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": pa.array(own.sizes),
                         "n_known": per_text((words > 0).astype(np.int64)[own.word]),
                         "base_sum": per_text(np.log10(words + 0.5)[own.word]),
                         "model_sum": per_text(own.walk(words, arcs, total)), "new_words": pa.array(brought)})
    return score


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([pa.array([sum(len(tokens_of(t)) for t in texts_as_bytes(batch["text"]))], pa.int64())], ["n"])


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document with its log10 probabilities under a unigram baseline and the automaton.

    ``held_out`` is a condition on the documents; all others are learnt from.
    A null text is empty and consists of the end alone. Repeated rows count
    as often as they occur.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    dealt = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).alias("block"))
    total = map_batches(dealt.filter(~F.col("held_out")).select("text"), _count_tokens, "n bigint").agg(F.sum("n")).first()[0] or 0
    arc_bits = min(64, int(chars).bit_length() + SPARE_BITS)
    # Both uses of the dealt documents share one shuffle by block.
    listed = dealt.groupBy("block").applyInArrow(
        _list_arcs(-(-blocks // BLOCKS_PER_RANGE), arc_bits),
        "block bigint, range bigint, words binary, word_counts binary, arcs binary, arc_counts binary")
    added = listed.groupBy("range").applyInArrow(
        _add_up, "block bigint, range bigint, word_counts binary, arc_counts binary, new_words bigint")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sums = store(dealt.groupBy("block").cogroup(added.groupBy("block")).applyInArrow(
        _score_block(total, arc_bits), f"doc_id {id_type}, held_out boolean, n_tokens bigint, n_known bigint, "
                             "base_sum double, model_sum double, new_words bigint"))
    distinct = sums.agg(F.sum("new_words")).first()[0] or 0
    base_norm = math.log10(total + 0.5 * (distinct + 1))
    unseen = math.log10(max(DISCOUNT * distinct, 1) / max(total, 1))
    return sums.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_sum") - F.col("n_tokens") * base_norm).alias("base_score"),
        (F.col("model_sum") + (F.col("n_tokens") - F.col("n_known")) * unseen).alias("score"))


def scores_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model learnt from four fifths of them."""
    return score_texts(read_documents(spark, folder), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
