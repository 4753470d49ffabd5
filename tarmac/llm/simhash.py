"""Near-duplicate detection by SimHash fingerprints and multi-index hashing.

Each text becomes a 64-bit fingerprint: a bit is set when it is set in more
than half of the hashes of the text's word shingles. Fingerprints that differ
in few bits are then found without comparing pairs. Every distinct fingerprint
is cut into segments and filed in one table per segment, under the segment's value. Two
fingerprints within the limit differ little in at least one segment, so
looking up the small Hamming ball around each segment's value finds
them; those found together are checked on their whole distance.

Large groups of near copies, or very many fingerprints, fill some buckets with
more fingerprints than can be compared. Those are split by the whole
fingerprint: each is filed under all values near it, where a bucket holds no more
than a ball has members. So no bucket grows with the data and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import join_by_key, map_batches, read_documents, store, text_rows, texts_as_bytes
from tarmac.session import cut_lineage

HASH_SEED = 42
BITS = 64
SEGMENTS = 3
# Fingerprints compared with each other in one bucket of a segment's table; fuller ones are split.
BUCKET_PRINTS = 64
# Shingles unpacked to bits at once (64 bytes each); a multiple of 255, the rows a byte can count.
_CHUNK = 255 * 256


def _ones_per_bit(digests: bytes) -> np.ndarray:
    """How often each of the 64 bits is set among big-endian 8-byte digests."""
    total = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(digests), _CHUNK * 8):
        part = np.frombuffer(digests, np.uint8, min(_CHUNK * 8, len(digests) - at), at)
        # Eight bit counters side by side in each 64-bit lane; 255 rows fit before one overflows.
        lanes = np.unpackbits(part).view(np.uint64).reshape(-1, 8)
        full = len(lanes) // 255 * 255
        sums = lanes[:full].reshape(-1, 255, 8).sum(axis=1)
        total += sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        total += lanes[full:].sum(axis=0).view(np.uint8)
    return total


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash of a UTF-8 text; 0 when it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    digest = xxhash.xxh64_digest
    digests = b"".join([digest(s, HASH_SEED) for s in shingles])
    bits = 2 * _ones_per_bit(digests) > len(digests) // 8
    return int.from_bytes(np.packbits(bits).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One row (doc_id, print) per document; a null or wordless text has fingerprint zero."""
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in texts_as_bytes(batch["text"])]
            yield pa.record_batch([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "print"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(text_rows(docs), of_batches, f"doc_id {id_type}, print bigint")


def _ball(radius: int, width: int = BITS) -> list[int]:
    """Signed 64-bit masks of at most ``radius`` set bits among the lowest ``width``."""
    masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _filed_by_segment(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """Rows (key, print, own): each fingerprint under the values near its own value in every segment."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for i, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False)):
        value = F.shiftrightunsigned("print", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        # Of the differing bits, no more than this fall into the segment that has fewest.
        keys += [F.struct((value.bitwiseXOR(F.lit(m)) * segments + i).alias("key"), F.lit(m == 0).alias("own"))
                 for m in _ball(max_bits // segments, high - low)]
    return prints.select("print", F.explode(F.array(*keys)).alias("k")).select("k.key", "print", "k.own")


def _links_in_balls(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints filed under all whole values within half the limit."""
    inner, outer = _ball(max_bits // 2), _ball((max_bits + 1) // 2)
    masks = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(i < len(inner)).alias("near"))
                      for i, m in enumerate(outer)])
    # Each row becomes many, so they are dealt to all cores first.
    spread = prints.repartition(4 * prints.sparkSession.sparkContext.defaultParallelism, "print")
    filed = (spread.select("print", F.explode(masks).alias("m"))
             .select(F.col("print").bitwiseXOR(F.col("m.mask")).alias("key"), "print", "m.near"))
    # At most one row per member of the ball around the key.
    shared = filed.groupBy("key").agg(F.min(F.when(F.col("near"), F.col("print"))).alias("hub"),
                                      F.collect_list("print").alias("members"))
    return (shared.filter((F.size("members") > 1) & F.col("hub").isNotNull())
            .select(F.explode("members").alias("a"), F.col("hub").alias("b")).filter(F.col("a") != F.col("b")))


def near_links(prints: DataFrame, max_bits: int = 2, segments: int = SEGMENTS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints differing in at most ``max_bits`` bits.

    Linked fingerprints form the same connected groups as all such pairs
    would; every link itself satisfies the limit. There must be two ``segments`` or more.
    """
    filed = _filed_by_segment(prints, max_bits, segments)
    sizes = store(filed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    met = join_by_key(filed, sizes, "key", "n")
    buckets = met.filter(F.col("n") <= BUCKET_PRINTS).groupBy("key").agg(
        F.collect_list(F.when(F.col("own"), F.col("print"))).alias("owners"), F.collect_list("print").alias("members"))
    pairs = buckets.select(F.explode("owners").alias("a"), "members").select("a", F.explode("members").alias("b")).filter(F.col("a") != F.col("b"))
    crowded = met.filter(F.col("n") > BUCKET_PRINTS).select("print").distinct()
    return (pairs.unionByName(_links_in_balls(crowded, max_bits))
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct())


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); root is the group's smallest node.

    Alternates two star steps, each moving links to the smallest neighbour,
    until nothing changes; the number of steps grows with the logarithm of a
    group's size. A node's neighbours are never gathered in one place.
    """
    def stars(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        return edges.join(least.withColumn("least", F.least("a", "least")), "a")

    def mark(edges: DataFrame) -> tuple:
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while (now := mark(edges)) != before:
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (stars(both).filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = stars(large)
        edges = cut_lineage(small.select("a", F.col("least").alias("b"))
                            .union(small.select(F.col("b").alias("a"), F.col("least").alias("b")))
                            .filter(F.col("a") != F.col("b")).distinct())
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) per document.

    ``component_id`` is the smallest doc_id that links reach, the document's
    own included. Repeated rows give repeated results; a null doc_id keeps its
    row and never becomes a component's id unless the component has no other.
    """
    prints = store(fingerprints(docs, shingle_words))
    classes = cut_lineage(prints.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")))
    groups = connected_groups(near_links(classes.select("print"), max_bits))
    linked = classes.join(groups, classes["print"] == groups["node"]).select("print", "root", "first_id")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    linked = linked.join(smallest, "root").select("print", "group_id")
    ids = store(classes.join(linked, "print", "left").select(
        "print", "copies", F.coalesce("group_id", "first_id").alias("component_id")))
    return join_by_key(prints, ids, "print", "copies").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents: three-word shingles, two differing bits."""
    return near_duplicates(read_documents(spark, folder))


def one_of_each_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near copies, all columns kept: the smallest doc_id of each group stays.

    Of rows that repeat a doc_id one stays. Documents without an id can't be
    told apart by it, so all of them stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    keep = found.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    # The semi-join and the removal of repeats share one shuffle by doc_id.
    kept = docs.join(keep, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id is null"))
