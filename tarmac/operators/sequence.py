"""Numbering rows in order within groups, without letting one large group sit in one task.

A window partitioned by a group key sends each group whole to one task. That
is right for ordinary groups (an aircraft flies a handful of legs a day), but
a junk key shared by a large share of rows would make one task do all of
their work. Groups above a row bound are therefore found first, with a
partially aggregated count; their number is at most rows / bound, so the
key list has a proven size and is broadcast. Those groups are
range-partitioned on the full ordering key, which cuts a large group into
consecutive slices on many tasks; each slice is numbered locally and then
shifted by the sizes of the slices before it, and a slice's first row takes
its predecessor from the end of the previous slice. All other groups use the
plain window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import cut_lineage

# Groups with more rows than this are split across tasks.
HOT_GROUP_ROWS = 1_000_000
_POS_BITS = 33


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _window_sequence(df: DataFrame, group: list, order: list, carry: list) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.select("*", F.row_number().over(w).alias("seq"),
                     *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry])


def _split_sequence(df: DataFrame, group: list, order: list, carry: list) -> DataFrame:
    spark = df.sparkSession
    parts = spark.sparkContext.defaultParallelism
    keyed = df.withColumn("_rid", F.monotonically_increasing_id())
    full_order = [*[F.col(g).asc_nulls_first() for g in group], *order, F.col("_rid").asc()]
    ordered = keyed.repartitionByRange(parts, *full_order).sortWithinPartitions(*full_order)
    # Assigned after the sort: the partition number and the row's place in it.
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id()).select(
        "*", F.shiftright("_mid", _POS_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)).alias("_pos"))
    # Stored once: both uses below must see the same slices, and range bounds are sampled anew on each run.
    ordered = cut_lineage(ordered)
    local_w = Window.partitionBy("_pid", *group).orderBy("_pos")
    local = ordered.select("*", F.row_number().over(local_w).alias("_lseq"),
                           *[F.lag(c).over(local_w).alias(f"_lprev_{c}") for c in carry])
    slices = local.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), "_pos").alias("_last"))
    slice_w = Window.partitionBy(*group).orderBy("_pid")
    renamed = {k: f"_k{i}" for i, k in enumerate(["_pid", *group])}
    offsets = slices.select(
        *[F.col(k).alias(v) for k, v in renamed.items()],
        F.coalesce(F.sum("_n").over(slice_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lag("_last").over(slice_w).alias("_before"))
    # One row per (slice, large group): bounded by partitions x large groups.
    offsets = F.broadcast(offsets)
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()])
    joined = local.join(offsets, on, "inner")
    return joined.select(
        *df.columns,
        (F.col("_lseq") + F.col("_offset")).alias("seq"),
        *[F.when(F.col("_lseq") == 1, F.col("_before").getField(c)).otherwise(F.col(f"_lprev_{c}"))
          .alias(f"prev_{c}") for c in carry])


def sequence_within_groups(df: DataFrame, group: list, order: list, carry: list,
                           hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Adds ``seq`` (1-based position in ``order`` within ``group``) and ``prev_<c>`` for each
    column ``c`` of ``carry`` (its value on the previous row of the group, null on the first).

    ``order`` must order rows completely up to rows that are interchangeable.
    """
    spark = df.sparkSession
    sizes = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    hot = sizes.filter(F.col("_rows") > hot_rows).select(*group).collect()
    if not hot:
        out = _window_sequence(df, group, order, carry)
    else:
        keys = F.broadcast(spark.createDataFrame(hot, df.select(*group).schema))
        cond = _null_safe_on(df, keys, group)
        normal = df.join(keys, cond, "left_anti")
        heavy = df.join(keys, cond, "left_semi")
        out = _window_sequence(normal, group, order, carry).unionByName(
            _split_sequence(heavy, group, order, carry))
    return out.withColumn("seq", F.col("seq").cast("int"))
