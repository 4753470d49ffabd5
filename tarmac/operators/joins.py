"""Join helpers that decide broadcasting from a measured size, never from a guess."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import cut_lineage

# Most bytes a lookup may have and still be shipped whole to every executor.
DEFAULT_BROADCAST_BYTES = 256 << 20
# What a value takes besides its text.
_VALUE_BYTES = 16


def measured_bytes(df: DataFrame) -> int:
    """About what all rows take in memory: text by its length, nested values by that of their JSON, the rest at a fixed cost."""
    sized = {"string": F.octet_length, "binary": F.octet_length}
    nested = dict.fromkeys(("struct", "array", "map"), lambda c: F.octet_length(F.to_json(F.struct(c))))
    texts = [F.coalesce((sized | nested)[kind](F.col(f"`{f.name}`")), F.lit(0))
             for f in df.schema if (kind := f.dataType.typeName()) in sized | nested]
    row = sum(texts, F.lit(_VALUE_BYTES * (len(df.columns) + 1)))
    return df.agg(F.sum(row.cast("bigint"))).first()[0] or 0


def hint_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Like ``broadcast_if_small``, but the frame stays lazy: later reads see later data."""
    return F.broadcast(df) if measured_bytes(df) <= max_bytes else df


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` marked for broadcast when its rows take at most ``max_bytes``.

    The frame is first checkpointed to the session's shared checkpoint folder
    and measured there, so the decision rests on its real size, the later join
    reads the stored rows instead of recomputing them, and a lost executor
    loses nothing. A larger frame is returned unmarked, leaving Spark to
    shuffle both sides (and adaptive execution to split skewed partitions).
    """
    measured = cut_lineage(df)
    if measured_bytes(measured) <= max_bytes:
        return F.broadcast(measured)
    return measured


def without_repeats(df: DataFrame) -> DataFrame:
    """``df`` with exact repeated rows removed (nulls equal), for wide rows of which few repeat.

    A first pass counts 64-bit hashes of whole rows. Rows whose hash occurs once have no
    copy and pass through; only the others are compared in full. So tasks hold hashes, not
    rows, and hardly any rows are shuffled. ``df`` is read several times and must give the same rows each time.
    """
    marked = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = broadcast_if_small(
        marked.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_hash"))
    single = marked.join(repeated, "_hash", "left_anti").select(*df.columns)
    return single.unionByName(marked.join(repeated, "_hash", "left_semi").select(*df.columns).distinct())
