"""Token-id files compressed with a Re-Pair grammar.

Documents are tokenized in doc_id order and packed into shards of two
million ids. Within a shard, frequent pairs of neighbouring symbols are
replaced by new symbols, again and again. A shard stores the pairs as rules,
how many ids each new symbol expands to, and the remaining symbols. No pair
spans two documents, so any document, or any stretch of one, can be decoded
by itself.

A token file is a Parquet table with one shard per row, which Spark commits
atomically to any file system and reads in parallel.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm.common import Remembered, map_batches, read_documents, text_rows
from tarmac.session import checkpoint_dir

END_ID = 2
SHARD_IDS = 2_000_000
# Occurrences that make a pair worth a rule.
MIN_PAIR_COUNT = 12
# Distinct words, and pieces of words, whose ids a worker remembers.
KNOWN_WORDS = 150_000

# A single space between other characters always begins a new piece.
_SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
# The published split pattern of byte-level vocabularies, and the characters on
# whose classes all versions of Unicode agree; words with others go through the tokenizer's own.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_UNUSUAL = re.compile("[^\t\n\r\x20-\x7e\xa1-\u024f]")


# White space that parts no words but stands beside a space.
_SPACE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_OUTER_SPACE = rf"\A\z|\A[{_SPACE}]|[{_SPACE}]\z"


def _byte_letters() -> np.ndarray:
    """Byte-level vocabularies write bytes that don't print as the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = np.arange(256, dtype="<u2")
    others = np.setdiff1d(letters, plain)
    letters[others] = 256 + np.arange(len(others))
    return letters


_LETTERS = _byte_letters()


class WordEncoder:
    """Encodes texts exactly as the tokenizer does, remembering the ids of words already seen.

    Byte-level tokenizers never merge across the space that precedes a word,
    so a text's ids are those of its words, each with its leading space.
    ``specials_as_text`` takes the names of special tokens as ordinary text;
    otherwise they become those tokens, as in a plain call.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False, known: int = KNOWN_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = specials_as_text
        self.specials = [] if specials_as_text else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.model = self.tokenizer.model
        self.letters = _LETTERS
        # Ids are little-endian 32-bit bytes.
        self.word_ids = Remembered(known, self._encode_words)
        self.piece_ids = Remembered(known, self._encode_pieces)

    def whole(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, encoded by the tokenizer in one go."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        # No UTF-8 text has the byte 255, so it can part the pieces.
        joined = np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8)
        letters = _LETTERS[joined].tobytes().decode("utf-16-le").split("\xff")
        return [array("I", [t.id for t in tokens]).tobytes() for tokens in map(self.model.tokenize, letters)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words without outer white space, each after a space."""
        if _UNUSUAL.search("".join(words)):
            usual = [w for w in words if not _UNUSUAL.search(w)]
            found = dict(zip(usual, self._encode_words(usual), strict=True)) if usual else {}
            unusual = [w for w in words if w not in found]
            found.update(zip(unusual, self.whole([" " + w for w in unusual]), strict=True))
            return [found[w] for w in words]
        pieces = _PIECE.findall(" " + " ".join(words))
        ids = self.piece_ids(pieces)
        starts = [i for i, p in enumerate(pieces) if p[0] == " "]
        return [ids[a] if b - a == 1 else b"".join(ids[a:b]) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]

    def ids_of_words(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, each after a space; white space within or around them is allowed."""
        outer = pc.match_substring_regex(pa.array(words, pa.string()), _OUTER_SPACE + "| ").to_pylist()
        inner = [w for w, o in zip(words, outer, strict=True) if not o]
        others = [w for w, o in zip(words, outer, strict=True) if o]
        found = dict(zip(inner, self._encode_words(inner), strict=True)) if inner else {}
        found.update(zip(others, self.whole([" " + w for w in others]), strict=True))
        return [found[w] for w in words]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, ``END_ID`` after each text, and the number of ids of each; a null text is empty."""
        texts = pc.fill_null(texts, "")
        split = pc.split_pattern(texts, " ")
        firsts = np.asarray(split.offsets)[:-1] - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        place = np.array(coded.indices, dtype=np.int64)
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        outer = pc.match_substring_regex(coded.dictionary, _OUTER_SPACE).to_numpy(zero_copy_only=False)
        table = np.full(len(words), b"", object)
        table[~outer] = self.word_ids([w for w, o in zip(words, outer.tolist(), strict=True) if not o])
        heads = self.whole([h.as_py() for h in split.flatten().take(pa.array(firsts))])
        # A text with white space beside a space is cut only where that is safe; one with special tokens isn't cut.
        odd = outer[place]
        odd[firsts] = False
        document = np.repeat(np.arange(len(texts)), np.diff(np.append(firsts, len(place))))
        special = np.zeros(len(texts), bool)
        for name in self.specials:
            special |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        alone = np.union1d(document[odd], np.flatnonzero(special))
        for i in alone.tolist():
            first, *rest = [texts[i].as_py()] if special[i] else _SAFE_CUT.split(texts[i].as_py())
            heads[i] = b"".join(self.whole([first, *(" " + r for r in rest)]))
        nothing, end = len(table), len(table) + 1
        place[np.isin(document, alone)] = nothing
        place[firsts] = np.arange(len(texts)) + end + 1
        place = np.insert(place, np.append(firsts[1:], len(place)), end)
        parts = [*table.tolist(), b"", END_ID.to_bytes(4, "little"), *heads]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts)) // 4
        starts = np.cumsum(sizes) - sizes
        long = sizes[place]
        shift = starts[place] - (np.cumsum(long) - long)
        ids = np.frombuffer(b"".join(parts), "<u4")[np.repeat(shift, long) + np.arange(long.sum())]
        ends = np.cumsum(long)[np.flatnonzero(place == end)]
        return ids, np.diff(np.append(0, ends))


def _compatible(lefts: list[int], rights: list[int]) -> list[int]:
    """Which pairs, the first ones preferred, to replace in one pass: their occurrences must not overlap.

    So no symbol may be first in one pair and second in another. A symbol
    paired with itself takes part in no other pair.
    """
    role: dict[int, str] = {}
    chosen = []
    for i, (left, right) in enumerate(zip(lefts, rights, strict=True)):
        if left == right:
            if left not in role:
                role[left] = "both"
                chosen.append(i)
        elif role.get(left, "first") == "first" and role.get(right, "second") == "second":
            role[left], role[right] = "first", "second"
            chosen.append(i)
    return chosen


def compress(ids: np.ndarray, sizes: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Re-Pair: (rules, symbols, ends). Rule i is the pair that symbol ``first_symbol + i`` stands for.

    Goes on until no pair occurs ``MIN_PAIR_COUNT`` times. ``sizes`` are the
    ids of each document and ``ends`` the places in the symbols where each
    ends. A document's last id takes part in no pair.
    """
    symbols = ids.astype(np.int64)
    last = np.zeros(len(symbols), dtype=bool)
    last[np.cumsum(sizes) - 1] = True
    rules = [np.zeros((0, 2), np.int64)]
    newest, count = 0, first_symbol
    waiting = np.zeros((0, 2), np.int64)
    while True:
        # A pair becomes frequent only by a new symbol; others are counted again if they were frequent and had to wait.
        as_first, as_second = np.zeros((2, count), dtype=bool)
        as_first[waiting[:, 0]], as_second[waiting[:, 1]] = True, True
        new = symbols >= newest
        places = np.flatnonzero(~(last[:-1] | last[1:]) & (
            new[:-1] | new[1:] | (as_first[symbols[:-1]] & as_second[symbols[1:]])))
        bits, place_bits = count.bit_length(), len(symbols).bit_length()
        if 2 * bits + place_bits > 63:
            raise ValueError(f"a document of {len(symbols)} ids is too long for {first_symbol} kinds of ids")
        # Sorting pairs with their places brings the occurrences of each together, in order.
        keys = np.sort((symbols[places] << bits | symbols[places + 1]) << place_bits | places)
        pairs = keys >> place_bits
        starts = np.flatnonzero(np.diff(pairs, prepend=-1))
        counts = np.diff(starts, append=len(pairs))
        frequent = np.flatnonzero(counts >= MIN_PAIR_COUNT)
        if not len(frequent):
            return np.concatenate(rules), symbols, np.flatnonzero(last) + 1
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")]
        codes = pairs[starts[frequent]]
        found = np.stack([codes >> bits, codes & ((1 << bits) - 1)], axis=1)
        chosen = _compatible(*found.T.tolist())
        rules.append(found[chosen])
        waiting = np.delete(found, chosen, axis=0)
        often = counts[frequent[chosen]]
        rule = np.repeat(np.arange(len(chosen)), often)
        within = np.arange(len(rule)) - np.repeat(np.cumsum(often) - often, often)
        places = keys[starts[frequent[chosen]][rule] + within] & ((1 << place_bits) - 1)
        # In a run of one symbol every other pair is replaced.
        run = np.maximum.accumulate(np.where((np.diff(places, prepend=-9) != 1) | (within == 0), np.arange(len(places)), 0))
        free = (np.arange(len(places)) - run) % 2 == 0
        places, rule = places[free], rule[free]
        symbols[places] = count + rule
        newest, count = count, count + len(chosen)
        keep = np.ones(len(symbols), dtype=bool)
        keep[places + 1] = False
        symbols, last = symbols[keep], last[keep]


def expansion_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = np.ones(first_symbol + len(rules), dtype=np.int64)
    for i, (left, right) in enumerate(rules.tolist()):
        lengths[first_symbol + i] = lengths[left] + lengths[right]
    return lengths[first_symbol:]


class Grammar:
    """Decodes a shard's symbols; any slice of them by itself."""

    def __init__(self, rules: np.ndarray, lengths: np.ndarray, first_symbol: int):
        self.lengths = np.append(np.ones(first_symbol, np.int32), lengths.astype(np.int32))
        self.starts = np.append(np.arange(first_symbol), first_symbol + np.cumsum(lengths) - lengths).astype(np.int32)
        # The ids of every symbol, one after another. Rules use earlier symbols only, so
        # those between two uses of a newer one can be filled together.
        self.ids = np.append(np.arange(first_symbol), np.zeros(lengths.sum(), np.int64)).astype("<u4")
        done = 0
        while done < len(rules):
            newest = np.maximum.accumulate(rules[done:].max(axis=1).astype(np.int64))
            ready = done + int(np.searchsorted(newest, first_symbol + done))
            at = self.starts[first_symbol + done]
            filled = self.expand(rules[done:ready].reshape(-1))
            self.ids[at:at + len(filled)] = filled
            done = ready

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        sizes = self.lengths[symbols]
        before = np.cumsum(sizes, dtype=np.int32) - sizes
        places = np.repeat(self.starts[symbols] - before, sizes)
        places += np.arange(len(places), dtype=np.int32)
        return self.ids[places]

    def stretch(self, symbols: np.ndarray, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a document given by its symbols, decoding only what covers them."""
        ends = np.cumsum(self.lengths[symbols])
        first, last = np.searchsorted(ends, [start, stop - 1], "right")
        skipped = ends[first - 1] if first else 0
        return self.expand(symbols[first:last + 1])[start - skipped:stop - skipped]


# The encoder that this worker process made last; its words serve later tasks too.
_latest: dict[str, WordEncoder] = {}


def _encoder(definition) -> WordEncoder:
    if definition.value not in _latest:
        _latest.clear()
        _latest[definition.value] = WordEncoder(definition.value)
    return _latest[definition.value]


SHARD_SCHEMA = ("part int, shard int, doc_ids array<{id}>, n_ids bigint, first_symbol int, rules binary, "
                "lengths binary, symbols binary, doc_ends array<int>")


def _shard(part: int, number: int, doc_ids: list, ids: np.ndarray, sizes: np.ndarray, first_symbol: int,
           id_type) -> pa.RecordBatch:
    rules, symbols, ends = compress(ids, sizes, first_symbol)
    row = [part, number, doc_ids, len(ids), first_symbol, rules.astype("<u4").tobytes(),
           expansion_lengths(rules, first_symbol).astype("<u4").tobytes(),
           # All lower halves, then all upper ones, which are mostly zero and compress well.
           np.stack([symbols & 0xFFFF, symbols >> 16]).astype("<u2").tobytes(), ends.tolist()]
    kinds = [pa.int32(), pa.int32(), pa.list_(id_type), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary(),
             pa.list_(pa.int32())]
    names = ["part", "shard", "doc_ids", "n_ids", "first_symbol", "rules", "lengths", "symbols", "doc_ends"]
    return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str) -> None:
    """Tokenize whole texts in ascending doc_id order and write them to ``path``.

    Each document ends with ``END_ID``, which may also occur inside one: where
    documents end is stored. A null text is empty. Null ids come first,
    repeated ids stay side by side.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(definition)
    first_symbol = Tokenizer.from_str(definition).get_vocab_size()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shipped)
        part, number, held = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        ids: list[np.ndarray] = []
        counts: list[np.ndarray] = []
        for batch in batches:
            found, sizes = encoder.encode(batch["text"])
            ends = np.cumsum(sizes)
            first = 0
            while first < len(sizes):
                # As many documents as fill the shard, at least one.
                before = ends[first - 1] if first else 0
                last = min(int(np.searchsorted(ends, before + SHARD_IDS - held)) + 1, len(sizes))
                doc_ids += batch["doc_id"][first:last].to_pylist()
                ids.append(found[before:ends[last - 1]])
                counts.append(sizes[first:last])
                held += int(ends[last - 1] - before)
                first = last
                if held >= SHARD_IDS:
                    yield _shard(part, number, doc_ids, np.concatenate(ids), np.concatenate(counts), first_symbol,
                                 batch["doc_id"].type)
                    number, held, doc_ids, ids, counts = number + 1, 0, [], [], []
        if doc_ids:
            yield _shard(part, number, doc_ids, np.concatenate(ids), np.concatenate(counts), first_symbol,
                         batch["doc_id"].type)

    rows = text_rows(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    map_batches(rows, pack, SHARD_SCHEMA.format(id=id_type)).write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a token file, each with ``start``, the number of ids in all shards before it."""
    shards = spark.read.parquet(path)
    sizes = shards.groupBy("part", "shard").agg(F.sum("n_ids").alias("n"))
    # Summed within parts first, so the window over everything sees one row per part.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    inside = sizes.select("part", "shard", (F.sum("n").over(
        Window.partitionBy("part").orderBy("shard")) - F.col("n")).alias("shard_start"))
    starts = inside.join(before, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("start"))
    return shards.join(F.broadcast(starts), ["part", "shard"])


def decode_documents(shards: DataFrame, with_ids: bool = False) -> DataFrame:
    """One row per document of the shards: doc_id, start, n_tokens, ids_crc32 and, if asked for, its ids."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
                lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
                ends = np.array(row["doc_ends"], np.int64)
                low, high = np.frombuffer(row["symbols"], "<u2").reshape(2, -1).astype(np.int64)
                symbols = high << 16 | low
                grammar = Grammar(rules, lengths, row["first_symbol"])
                ids = grammar.expand(symbols)
                stops = np.cumsum(grammar.lengths[symbols])[ends - 1]
                starts = np.append(0, stops[:-1])
                data = memoryview(ids.tobytes())
                sums = [crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
                columns = {"doc_id": pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                           "start": pa.array(starts + row["start"]), "n_tokens": pa.array(stops - starts),
                           "ids_crc32": pa.array(sums, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()),
                                                              pa.array(ids.astype(np.int64)))
                yield pa.record_batch(list(columns.values()), list(columns))

    id_type = shards.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"doc_id {id_type}, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<bigint>" * with_ids
    return map_batches(shards, unpack, schema)


def token_file_digest(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write the documents to a new token file in the shared folder and describe each as read back from it."""
    path = os.path.join(checkpoint_dir(docs.sparkSession), f"tokens-{uuid.uuid4().hex}")
    write_token_file(docs, path, tokenizer_file)
    return decode_documents(read_token_file(docs.sparkSession, path))


def default_tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place, length and checksum in the token file of the folder's documents."""
    return token_file_digest(read_documents(spark, folder), default_tokenizer_file())
