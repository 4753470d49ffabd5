"""Aligning the tokens that two tokenizers give the same texts.

Each distinct text is tokenized once, however many documents hold it: texts
are brought together by a shuffle on the whole text, counted, cut into the
tokens of both vocabularies and aligned by bytes. Wherever a token of each ends
at the same byte, the texts so far agree, which closes a group of tokens and
links the two that end there. Link counts over the corpus weigh each text by
its number of documents, and the measures return to the documents by a digest
of the text.

Two linked tokens end alike, so one is the end of the other. That bounds the
kinds of links by the bytes in both vocabularies together, a few hundred thousand for
usual ones, whatever the size of the corpus; the counts fit every task.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarmac.llm.common import Remembered, join_by_key, map_batches, read_documents, store
from tarmac.llm.token_store import WordEncoder, default_tokenizer_file

# Distinct words that a worker remembers, aligned, and pieces of words by themselves.
KNOWN_WORDS = 120_000
# A single space between other characters begins a new token in both vocabularies.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
_SPACE = "▁"


class Aligner:
    """Links the tokens of a byte-level vocabulary with those of a piece vocabulary.

    Texts are cut into words, each with the space before it. Neither tokenizer
    has tokens that go on after a word's end, so words can be aligned alone and remembered.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.first = WordEncoder(tokenizer_json, specials_as_text=True, known=KNOWN_WORDS)
        self.second = SentencePieceProcessor(model_proto=piece_model)
        letters = {chr(c): b for b, c in enumerate(self.first.letters.tolist())}
        vocabulary = self.first.tokenizer.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.first_bytes[number] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = range(self.second.get_piece_size())
        self.second_bytes = [bytes([int(self.second.id_to_piece(i)[3:5], 16)]) if self.second.is_byte(i)
                             else self.second.id_to_piece(i).replace(_SPACE, " ").encode() for i in pieces]
        if any(_SPACE in self.second.id_to_piece(i).lstrip(_SPACE) for i in pieces):
            raise ValueError("the piece vocabulary has pieces that go on after a space, so words can't be aligned alone")
        # Every id as text with each mark that may follow it.
        self.top = max(len(self.first_bytes), len(self.second_bytes))
        self.names = np.array([f"{i}{mark}" for mark in ",|;\n" for i in range(self.top)], object)
        self.align = Remembered(KNOWN_WORDS, self._align)

    def _align(self, words: list[str]) -> list[tuple | None]:
        """Per word: its tokens in both vocabularies, groups as text, and links as 64-bit numbers; None if bytes were changed."""
        spelt = [(" " + w).encode() for w in words]
        return self._groups(spelt, [np.frombuffer(a, "<u4") for a in self.first.ids_of_words(words)], self.second.encode(words, num_threads=1))

    def _groups(self, spelt: list[bytes], firsts: list, seconds: list) -> list[tuple | None]:
        """The words are aligned in one go, as if they were one text."""
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (map(np.ndarray.tolist, firsts), seconds))
        spellings = (self.first_bytes, a), (self.second_bytes, b)
        if any(b"".join(map(table.__getitem__, ids.tolist())) != b"".join(spelt) for table, ids in spellings):
            kept = [b"".join([self.first_bytes[i] for i in p]) == b"".join([self.second_bytes[i] for i in q]) == w
                    for w, p, q in zip(spelt, firsts, seconds, strict=True)]
            found = iter(self._groups(*(list(compress(side, kept)) for side in (spelt, firsts, seconds))) if any(kept) else ())
            return [next(found) if k else None for k in kept]
        n_a, n_b = (np.fromiter(map(len, side), np.int64, len(side)) for side in (firsts, seconds))
        a_end, b_end = (np.cumsum(np.fromiter(map(len, table), np.int64, len(table))[ids]) for table, ids in spellings)
        ends = np.intersect1d(a_end, b_end, assume_unique=True)
        a_group, b_group = np.searchsorted(ends, a_end), np.searchsorted(ends, b_end)
        a_last, b_last = a_end == ends[a_group], b_end == ends[b_group]
        word_last = np.zeros(len(b), np.int64)
        word_last[np.cumsum(n_b) - 1] = 1
        # The first side's tokens of each group, then the second's, each with the mark that follows it.
        named = np.concatenate([a + self.top * a_last, b + self.top * (2 * b_last + word_last)])
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        groups = "".join(self.names[named[order]].tolist()).split("\n")
        links = (a[a_last] * len(self.second_bytes) + b[b_last]).tobytes()
        cuts = (8 * np.cumsum(np.add.reduceat(a_last.astype(np.int64), np.cumsum(n_a) - n_a))).tolist()
        return [(p, q, text, links[start:stop]) for p, q, text, start, stop in zip(
            n_a.tolist(), n_b.tolist(), groups[:-1], [0, *cuts[:-1]], cuts, strict=True)]

    def texts(self, texts: list[str]) -> list[tuple]:
        """Per text: token counts of both vocabularies, the digest of its groups, and its links.

        An empty text, and one that a tokenizer changes, has no tokens.
        """
        cut = [_SAFE_CUT.split(t) if t else [] for t in texts]
        words = list({w for c in cut for w in c})
        known = dict(zip(words, self.align(words), strict=True))
        found = []
        for c in cut:
            parts = [known[w] for w in c]
            if not parts or None in parts:
                found.append((0, 0, "", b""))
            else:
                a, b, groups, links = zip(*parts, strict=True)
                found.append((sum(a), sum(b), sha256(";".join(groups).encode()).hexdigest(), b"".join(links)))
        return found


# The aligner that this worker process made last; its words serve later tasks too.
_latest: dict[tuple, Aligner] = {}


def _aligner(key: tuple) -> Aligner:
    if key not in _latest:
        _latest.clear()
        _latest[key] = Aligner(*key)
    return _latest[key]


def _sums_per_text(links: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct links with their numbers of occurrences, and where each text's begin and end."""
    text = np.repeat(np.arange(len(links)), [len(x) // 8 for x in links])
    flat = np.frombuffer(b"".join(links), np.int64)
    order = np.lexsort((flat, text))
    text, flat = text[order], flat[order]
    first = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(flat, prepend=-1) != 0))
    return flat[first], np.diff(first, append=len(flat)), np.searchsorted(text[first], np.arange(len(links) + 1))


def _align_texts(definitions):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(definitions.value)
        for batch in batches:
            a, b, groups, links = zip(*aligner.texts(batch["text"].to_pylist()), strict=True) if batch.num_rows else ([],) * 4
            kinds, often, ends = _sums_per_text(links)
            ends = pa.array(ends, pa.int32())
            yield pa.record_batch([batch["digest"], batch["copies"], pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                                   pa.array([len(x) // 8 for x in links], pa.int64()), pa.array(groups, pa.string()),
                                   pa.ListArray.from_arrays(ends, pa.array(kinds)), pa.ListArray.from_arrays(ends, pa.array(often.astype(np.int32)))],
                                  ["digest", "copies", "n_a", "n_b", "n_links", "groups_sha256", "links", "often"])
    return align


def _flat_links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links of a batch's texts one after another, how often each occurs, and the text it is in."""
    text = np.repeat(np.arange(batch.num_rows), batch["links"].value_lengths().to_numpy())
    return batch["links"].flatten().to_numpy(), batch["often"].flatten().to_numpy().astype(np.int64), text


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links, often, text = _flat_links(batch)
        kinds, place = np.unique(links, return_inverse=True)
        sums = np.zeros(len(kinds), np.int64)
        np.add.at(sums, place, often * batch["copies"].to_numpy()[text])
        yield pa.record_batch([pa.array(kinds), pa.array(sums)], ["link", "n"])


def _measure(shipped):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, counts, best = shipped.value
        for batch in batches:
            links, often, text = _flat_links(batch)
            place = np.searchsorted(kinds, links)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], text, often * best[place])
            np.add.at(sums[1], text, often * counts[place])
            yield pa.record_batch([*(batch[c] for c in ("digest", "copies", "n_a", "n_b", "n_links", "groups_sha256")),
                                   pa.array(sums[0]), pa.array(sums[1])],
                                  ["digest", "copies", "n_a", "n_b", "n_links", "groups_sha256", "n_best", "count_sum"])
    return measure


def aligned_texts(docs: DataFrame, tokenizer_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """The distinct texts by digest with their measures, and the links of the corpus with their counts.

    A null text counts as empty. ``links`` has first_id, second_id, n (in how
    many places of the corpus, copies included, the two are linked) and
    ``best``: whether the second token has no more frequent partner.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        definitions = first.read(), second.read()
    width = SentencePieceProcessor(model_proto=definitions[1]).get_piece_size()
    distinct = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(F.count(F.lit(1)).alias("copies"))
    aligned = store(map_batches(
        distinct.select(text_digest(F.col("text")).alias("digest"), "copies", "text"), _align_texts(spark.sparkContext.broadcast(definitions)),
        "digest binary, copies bigint, n_a bigint, n_b bigint, n_links bigint, groups_sha256 string, links array<bigint>, often array<int>"))
    counted = map_batches(aligned.select("copies", "links", "often"), _count_links, "link bigint, n bigint").groupBy("link").agg(
        F.sum("n").alias("n")).orderBy("link").toArrow()
    kinds, counts = (counted[c].combine_chunks().to_numpy(zero_copy_only=False) for c in ("link", "n"))
    highest = np.zeros(width, np.int64)
    np.maximum.at(highest, kinds % width, counts)
    best = counts == highest[kinds % width]
    measures = map_batches(aligned, _measure(spark.sparkContext.broadcast((kinds, counts, best))),
                           "digest binary, copies bigint, n_a bigint, n_b bigint, n_links bigint, groups_sha256 string, "
                           "n_best bigint, count_sum bigint")
    links = spark.createDataFrame(pa.table({"first_id": kinds // width, "second_id": kinds % width, "n": counts, "best": best}),
                                  "first_id bigint, second_id bigint, n bigint, best boolean")
    return measures, links


def text_digest(text: F.Column) -> F.Column:
    return F.unhex(F.sha2(text, 256))


def align_documents(docs: DataFrame, tokenizer_file: str, piece_file: str) -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256.

    ``n_a`` and ``n_b`` count the tokens of both vocabularies. ``n_best``
    counts the links to a token's most frequent partner in the corpus, and
    ``count_sum`` adds up the counts of all links. A text that is null, empty or
    changed by a tokenizer has zeros and no digest. Repeated rows give repeated results.
    """
    measures, _ = aligned_texts(docs.select("text"), tokenizer_file, piece_file)
    ids = store(docs.select("doc_id", text_digest(F.coalesce("text", F.lit(""))).alias("digest")))
    # Both end where a group does, so there is one link per group.
    return join_by_key(ids, store(measures), "digest", "copies").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, aligned between the byte-level and the piece vocabulary in the folder that TOKENIZER_DIR names."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_documents(read_documents(spark, folder), default_tokenizer_file(), pieces)
