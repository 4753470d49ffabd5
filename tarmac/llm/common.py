"""Shared plumbing: bounded Arrow batches, stored intermediate tables, safe column selection."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import checkpoint_dir
from tarmac.sources.tables import read_table

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Text sent to a Python worker at once; a single longer text still travels whole.
BATCH_BYTES = 8 << 20


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with batches bounded in bytes, so long texts don't fill a worker's memory."""
    df.sparkSession.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once as compressed Parquet in the shared checkpoint folder and read it back.

    Unlike a cached frame it survives lost executors, and later reads prune its columns.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), f"stored-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# A key counts as hot when it has more than one in this many of all rows, so there are fewer hot keys than this.
HOT_KEYS = 1_000


def join_by_key(rows: DataFrame, table: DataFrame, key: str, copies: str) -> DataFrame:
    """Inner join with a table that has one row per key and says, in ``copies``, how many rows have it.

    The few hot keys are broadcast, so their rows stay where they are; the
    others are shuffled, none of which fills a task. Both frames are read more than once.
    """
    total = table.agg(F.sum(copies)).first()[0] or 0
    is_hot = F.col(copies) * HOT_KEYS > total
    hot = F.broadcast(table.filter(is_hot))
    return rows.join(hot, key).unionByName(
        rows.join(hot.select(key), key, "left_anti").join(table.filter(~is_hot), key))


class Remembered:
    """What ``make`` returns for keys, kept while they keep turning up.

    Keys are looked up many at a time and made together where unknown. Once
    ``room`` of them have been met, those that don't turn up again while as
    many others do are forgotten, so frequent keys stay and memory is bounded.
    """

    def __init__(self, room: int, make: Callable[[list], list]):
        self.room, self.make = room, make
        self.recent: dict = {}
        self.older: dict = {}

    def __call__(self, keys: list) -> list:
        recent, older = self.recent, self.older
        unseen = list({k for k in keys if k not in recent})
        if older:
            recent.update({k: older[k] for k in unseen if k in older})
            unseen = [k for k in unseen if k not in recent]
        if unseen:
            recent.update(zip(unseen, self.make(unseen), strict=True))
        values = list(map(recent.__getitem__, keys))
        if len(recent) > self.room:
            self.older, self.recent = recent, {}
        return values


def texts_as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def text_rows(docs: DataFrame) -> DataFrame:
    """Only the id and text of each document, so other columns can't clash with results."""
    return docs.select(F.col("doc_id"), F.col("text"))
