"""Per-batch folders: small outputs published one folder per batch.

A micro-batch ``b`` writes its run-log row, its quarantined rows or its
running totals to its own folder ``NAME/batch=<b>``, and a rebuilt target
gets the next folder id.  Spark's Parquet writer creates ``_SUCCESS`` only after
every task committed, so a reader takes the folders that have it.  A replayed
batch overwrites its own folder with the same content, which keeps the
at-least-once ``foreachBatch`` safe without a transaction log.  One writer per
consumer is assumed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def batch_folder(root: str, batch_id: int) -> str:
    """Folder of one batch's version of a table."""
    return os.path.join(root, f"{PREFIX}{batch_id:012d}")


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a complete (``_SUCCESS``) folder under ``root``, ascending."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    jvm = spark._jvm
    out = []
    for st in fs.listStatus(hroot):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(PREFIX):]))
    return sorted(out)


def newest_below(spark: SparkSession, root: str, batch_id: int | None = None) -> int | None:
    """The newest complete batch id below ``batch_id`` (any, when None)."""
    ids = [b for b in complete_batches(spark, root) if batch_id is None or b < batch_id]
    return ids[-1] if ids else None


def read_newest(
    spark: SparkSession, root: str, schema: T.StructType, below: int | None = None
) -> DataFrame | None:
    """The newest complete version of a table, or None when there is none."""
    b = newest_below(spark, root, below)
    if b is None:
        return None
    return spark.read.schema(schema).parquet(batch_folder(root, b))


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write (or rewrite, on replay) the version of a table for one batch."""
    path = batch_folder(root, batch_id)
    df.write.mode("overwrite").parquet(path)
    return path


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Give a folder its final name; on HDFS and local disks this happens at once or not at all."""
    fs, hpath = _fs(spark, path)
    target = spark._jvm.org.apache.hadoop.fs.Path(to)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(hpath, target):
        raise FileExistsError(f"{to}: written by another job")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a pattern, sorted."""
    fs, hpattern = _fs(spark, pattern)
    return sorted(st.getPath().toString() for st in fs.globStatus(hpattern) or [])


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
