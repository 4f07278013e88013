"""Written intermediates in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.session import new_run_folder


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, fixes generated row numbers, and gives Spark the
    real size of the table.  The folder is removed when the session ends.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, job)
    df.write.parquet(path)
    jvm, sc = spark.sparkContext._jvm, spark.sparkContext._jsc
    where = jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(sc.hadoopConfiguration()).deleteOnExit(where)
    return spark.read.schema(df.schema).parquet(path)


def chosen(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and text are in ``keys`` (``doc_id``, ``text_key``)."""
    on = F.expr("xxhash64(string(d.text)) = k.text_key AND d.doc_id <=> k.doc_id")
    return docs.alias("d").join(keys.alias("k"), on, "left_semi")
