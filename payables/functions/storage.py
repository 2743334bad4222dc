"""Files and working tables on whatever store the cluster shares.

Every path goes through Hadoop's ``FileSystem``, so ``hdfs://``, ``s3a://``,
``file://`` and plain paths behave alike.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.sql import DataFrame, SparkSession

from payables.session import checkpoint_root


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``."""
    fs, where = _resolve(spark, path)
    return fs.exists(where)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, where = _resolve(spark, path)
    return fs.exists(where) and fs.getFileStatus(where).isDirectory()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, where = _resolve(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(where)) if fs.exists(where) else []


class WorkingTables:
    """Tables that one run writes into a fresh folder of the shared checkpoint folder.

    Writing cuts the lineage of an iterative job: a lost executor costs the
    tasks that ran on it, not the rounds before.  A table can be dropped as
    soon as nothing reads it any more; only tables written here are dropped.
    """

    def __init__(self, spark: SparkSession, purpose: str, compression: str = "snappy") -> None:
        self.spark = spark
        self.compression = compression
        self.folder = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"
        self._written: dict[str, str] = {}
        self._count = 0

    def save(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` and return the written table; a name may be used again for a later table.

        With ``partition_by``, rows with one value of that column can be read without the others.
        """
        path = f"{self.folder}/{self._count:03d}-{name}"
        self._count += 1
        df.write.parquet(path, partitionBy=partition_by, compression=self.compression)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def release_shuffles(self) -> None:
        """Have Spark remove shuffle files that nothing reads any more.

        It does so when the driver collects its garbage, which a job of few but
        large steps may not live to see.
        """
        gc.collect()
        self.spark.sparkContext._jvm.System.gc()

    def drop(self, name: str) -> None:
        """Remove a table that :meth:`save` wrote."""
        fs, where = _resolve(self.spark, self._written[name])
        fs.delete(where, True)
