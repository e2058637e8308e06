"""Typed scans of the landed tables and the shared work folder."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkwise.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of one table under a data folder (one Parquet file or folder per table)."""
    return os.path.join(root, f"{name}.parquet")


def typed_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table under its declared schema; columns come back in declared order."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one data folder.

    ``raw`` gives every landed row; ``current`` folds versions so that each key
    holds its latest row (see :mod:`rinkwise.operators.versions`).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def raw(self, name: str) -> DataFrame:
        return typed_scan(self.spark, self.root, name)

    def current(self, name: str) -> DataFrame:
        from rinkwise.operators.versions import current_rows

        return current_rows(self.raw(name), name)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, models and checkpoints.

    It is the session's checkpoint directory (``spark.checkpoint.dir``), which
    every executor can reach. When the session names none, a ``rinkwise``
    folder below the SQL warehouse directory becomes the checkpoint directory.
    On a cluster that directory must not be a local one.
    """
    cp = spark.sparkContext.getCheckpointDir()
    if cp:
        return cp
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("/", "file:")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    folder = warehouse.rstrip("/") + "/rinkwise"
    spark.sparkContext.setCheckpointDir(folder + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def files_in(spark: SparkSession, path: str) -> list[str] | None:
    """Names in a folder of any file system that Spark reads; None if it is no folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(place) or not fs.getFileStatus(place).isDirectory():
        return None
    return [status.getPath().getName() for status in fs.listStatus(place)]


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds data files or partitions, whatever markers stand beside them."""
    return any(name[0] not in "_." for name in files_in(spark, path) or [])


def run_folder(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder."""
    return os.path.join(shared_dir(spark), *parts)


def kept(rows: DataFrame) -> DataFrame:
    """Persist rows (memory, spilling to disk) in as many partitions as their size asks for.

    By default Spark keeps one partition for each shuffle partition, however few rows there are,
    and every later pass over the rows then starts that many tasks.
    """
    conf, name = rows.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        conf.set(name, before)


def lit_ts(value) -> F.Column:
    """A timestamp literal from a ``datetime`` (interpreted as UTC when naive)."""
    return F.lit(value).cast("timestamp")
