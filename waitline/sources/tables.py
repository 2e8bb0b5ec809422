"""Locating the tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Each may be a single file or a folder; the observation store may also be
partitioned by ``obs_date``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitline import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table of a data folder."""
    return spark.read.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def empty_frame(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


class Tables:
    """The tables of one data folder, scanned lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @property
    def observations(self) -> DataFrame:
        from waitline.sources.observations import read_observations
        return read_observations(self.spark, self.path("observations"))

    @property
    def responses(self) -> DataFrame:
        return self.read("responses").select(*schemas.RESPONSES.fieldNames())

    @property
    def stores(self) -> DataFrame:
        return self.read("stores").select(*schemas.STORES.fieldNames())

    @property
    def open_dates_raw(self) -> DataFrame:
        from waitline.sources.dimensions import load_open_dates_raw
        return load_open_dates_raw(self.spark, self.path("open_dates"))

    @property
    def regions_raw(self) -> DataFrame:
        return self.read("regions_raw")

    @property
    def stores_raw(self) -> DataFrame:
        return self.read("stores_raw")

    @property
    def legacy_files(self) -> DataFrame:
        return self.read("legacy_files").select("path", "content")
