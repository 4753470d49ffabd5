"""Writing warehouse tables so that a replacement is atomic and a rerun never appends.

A table is a folder of versions, ``<root>/<name>/_v<number>``. A new version
is written in full by one Spark job, whose commit leaves a ``_SUCCESS``
marker; readers take the highest version that has the marker. A job that
stops half way leaves an unmarked folder that nobody reads, so the previous
version stays current, and running the job again simply writes the next
version. Older versions stay in place for readers that are still using them.

Paths go through Hadoop's FileSystem API, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Spark skips folders that begin with an underscore, so reading a table's folder never mixes versions.
VERSION_PREFIX = "_v"


def warehouse_root(spark: SparkSession, namespace: str = "tarmac") -> str:
    """The session's warehouse folder (``spark.sql.warehouse.dir``) joined with ``namespace``."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/" + namespace


def job_root(spark: SparkSession, source_folder: str, job: str) -> str:
    """Where a job over ``source_folder`` keeps its tables: one namespace per input and job.

    Separate inputs never see each other's tables, ledgers or snapshots.
    """
    digest = hashlib.sha1((source_folder if "://" in source_folder else os.path.abspath(source_folder)).encode("utf-8")).hexdigest()[:12]
    return warehouse_root(spark, f"tarmac_{digest}") + "/" + job


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def _versions(spark: SparkSession, table_dir: str) -> list:
    """(number, path, committed) for every version folder of a table, oldest first."""
    fs, hpath, jvm = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit():
            committed = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER))
            out.append((int(name[len(VERSION_PREFIX):]), status.getPath().toString(), committed))
    return sorted(out)


def current_version_path(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest committed version of table ``name``, or None if it has none."""
    committed = [p for _, p, ok in _versions(spark, f"{root}/{name}") if ok]
    return committed[-1] if committed else None


def superseded_versions(spark: SparkSession, root: str, name: str, seconds: float = 0) -> list[str]:
    """Paths of versions of table ``name`` that a newer one replaced at least ``seconds`` ago, oldest first.

    Nothing here deletes them, as only the table's owner knows who still reads
    what. With ``seconds`` above the run time of the longest job, no reader is left.
    Not for tables stored in parts, whose old versions still hold current parts.
    """
    committed = [p for _, p, ok in _versions(spark, f"{root}/{name}") if ok]
    if not committed:
        return []
    fs, _, jvm = _fs(spark, committed[0])
    replaced = [fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(p, SUCCESS_MARKER)).getModificationTime() for p in committed[1:]]
    return [p for p, at in zip(committed, replaced, strict=False) if at <= 1000 * (time.time() - seconds)]


def replace_table(df: DataFrame, root: str, name: str, partition_by: list | None = None,
                  sidecars: dict | None = None) -> str:
    """Write ``df`` as the next version of table ``name`` under ``root`` and return its path.

    The write is one Spark job; the version becomes current only when the job
    commits. The new number is above every existing folder, committed or not,
    so an interrupted attempt is never reused or overwritten.

    ``sidecars`` maps names to small frames stored inside the version as hidden
    ``_<name>`` folders (Spark skips them when reading the table). They are
    written first, so the table's commit marker covers them too: a reader sees
    either the table together with its sidecars or neither.
    """
    existing = _versions(df.sparkSession, f"{root}/{name}")
    number = (existing[-1][0] + 1) if existing else 1
    path = f"{root}/{name}/{VERSION_PREFIX}{number:08d}"
    for key, side in (sidecars or {}).items():
        side.write.mode("errorifexists").parquet(f"{path}/_{key}")
    writer = df.write.mode("append" if sidecars else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_pending(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` into a hidden folder of table ``name`` that readers ignore; returns its path.

    Used when whether the rows may become the table is only known once they
    have been written (for example from metrics observed during the write).
    """
    path = f"{root}/{name}/_pending-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def commit_pending(spark: SparkSession, pending: str, root: str, name: str) -> str:
    """Make a pending folder the next version of table ``name`` with one directory rename."""
    existing = _versions(spark, f"{root}/{name}")
    number = (existing[-1][0] + 1) if existing else 1
    fs, src, jvm = _fs(spark, pending)
    target = f"{root}/{name}/{VERSION_PREFIX}{number:08d}"
    if not fs.rename(src, jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"could not commit {pending} as {target}")
    return target


def discard_pending(spark: SparkSession, pending: str) -> None:
    """Remove a pending folder that this job wrote and that will not become a version."""
    fs, src, _ = _fs(spark, pending)
    fs.delete(src, True)


# The sidecar that says where a table stored in parts keeps each part; null is the version's own folder.
PARTS = "parts"


def current_parts(spark: SparkSession, root: str, name: str) -> dict[str, str]:
    """The folder of every part of table ``name``; none if it was never written."""
    path = current_version_path(spark, root, name)
    if path is None:
        return {}
    own = os.path.basename(path)
    return {r.part: f"{root}/{name}/{r.version or own}/part={r.part}" for r in read_sidecar(spark, path, PARTS).collect()}


def replace_parts(df: DataFrame, root: str, name: str, filled: set[str], emptied: set[str] = frozenset()) -> str:
    """Write a version of table ``name`` that takes the parts ``filled`` from ``df`` and keeps all but ``emptied``.

    ``df`` says in its text column ``part`` where a row belongs. The files of other parts stay
    where they are; all parts change at once, with the new version's commit marker.
    """
    spark = df.sparkSession
    kept = [(part, path.split("/")[-2]) for part, path in current_parts(spark, root, name).items() if part not in filled | set(emptied)]
    places = spark.createDataFrame(kept + [(p, None) for p in sorted(filled)], "part string, version string")
    return replace_table(df, root, name, partition_by=["part"], sidecars={PARTS: places})


def read_sidecar(spark: SparkSession, version_path: str, key: str) -> DataFrame:
    """A sidecar frame stored with a table version by ``replace_table``."""
    return spark.read.parquet(f"{version_path}/_{key}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The current version of table ``name``, or None if it was never written."""
    path = current_version_path(spark, root, name)
    return spark.read.parquet(path) if path else None


def publish(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` in the session catalog under ``name`` (a view evaluated on read)."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def database_of(root: str) -> str:
    """The catalog database for a job's tables, named after the last two parts of its root folder."""
    return "_".join(root.rstrip("/").split("/")[-2:])


def replace_named_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace table ``name`` and let any query read it as ``<database>.<name>``; returns such a read.

    The name stands for the version just written. It moves there in one
    catalog operation, so a reader gets the old rows or the new, never both.
    """
    spark = df.sparkSession
    path = replace_table(df, root, name)
    database = database_of(root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{path}`")
    return spark.table(f"{database}.{name}")
