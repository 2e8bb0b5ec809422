"""Reading a table of landed responses as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waitline import schemas


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, path: str, schema=schemas.RESPONSES,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder as they are appended.

    A single-file table is read through an exact-match glob under its
    folder, since the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("basePath", parent)
        path = f"{parent}/{name[:-1]}[{name[-1]}]"
    return reader.parquet(path)
