"""Scanning the stored observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from waitline import schemas
from waitline.functions.dates import as_date


def _reader(spark: SparkSession, skip_corrupt: bool):
    """A reader whose treatment of unreadable files is set either way, so
    that the session's own setting cannot make a rewrite lose rows."""
    return spark.read.option("ignoreCorruptFiles", str(skip_corrupt).lower())


def read_observations(spark: SparkSession, path: str, start=None, end=None,
                      skip_corrupt: bool = False,
                      extra: list[str] | None = None) -> DataFrame:
    """Stored observations, optionally restricted to ``start <= obs_date <= end``.

    ``path`` may be a dataset partitioned by ``obs_date`` or files that carry
    ``obs_date`` as a column.  The date filter is a plain predicate on
    ``obs_date`` so that Catalyst prunes partitions or pushes it into the
    Parquet scan.  ``skip_corrupt`` skips unreadable files; it is for audits
    and reports, never for data about to be rewritten.  ``extra`` names text
    columns that some days have beyond the usual ones; others read as NULL.
    """
    extra = extra or []
    schema = StructType([*schemas.OBSERVATIONS.fields, *(
        StructField(name, StringType()) for name in extra)])
    df = _reader(spark, skip_corrupt).schema(schema).parquet(path)
    return filter_date_range(df.select(*schemas.OBSERVATION_COLUMNS, *extra),
                             "obs_date", start, end)


def unreadable_days(spark: SparkSession, path: str, days: list) -> DataFrame:
    """Days of a store partitioned by ``obs_date`` with a damaged file.

    A file whose footer cannot be read counts on any day.  Files of ``days``
    are read whole, since a file damaged in the middle yields its first rows:
    their number is compared with what the footer states.
    """
    file = F.col("_metadata.file_path").alias("_file")
    rows = _reader(spark, True).schema(schemas.OBSERVATIONS).parquet(path)
    # Needs no stored column, so the footers alone answer it.
    stated = rows.groupBy(file).agg(F.count(F.lit(1)).alias("_stated"))
    values = [c for c in schemas.OBSERVATION_COLUMNS if c != "obs_date"]
    # A digest of every value makes Spark decode all of them.
    read = (rows.filter(F.col("obs_date").isin(days))
            .select(file, F.xxhash64(*values).alias("_hash"))
            .groupBy("_file").agg(F.count(F.lit(1)).alias("_read"),
                                  F.bit_xor("_hash").alias("_digest")))
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.parquet").load(path)
             .select(F.col("path").alias("_file"), F.to_date("obs_date")
                     .alias("obs_date")))
    whole = F.col("_stated").isNotNull() & (
        ~F.col("obs_date").isin(days) | F.coalesce(
            (F.col("_read") == F.col("_stated"))
            & (F.col("_digest").isNotNull() | (F.col("_read") == 0)),
            F.col("_stated") == 0))
    return (files.join(stated, "_file", "left").join(read, "_file", "left")
            .filter(~whole).select("obs_date").distinct())


_DAY_IN_NAME = r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.parquet$"


def read_daily_files(spark: SparkSession, path: str, start=None, end=None,
                     skip_corrupt: bool = False) -> DataFrame:
    """Observations kept as one flat ``<prefix>_<YYYY-MM-DD>.parquet`` file
    per day, without ``obs_date`` or ``seq`` columns.

    The day comes from the file name and ``seq`` from the row's position
    among the rows of its store in that file (``_metadata.row_index``).  The
    date filter applies to the file-name date, so unneeded days are read
    only for their names.
    """
    return number_in_files(filter_date_range(
        daily_file_rows(spark, path, skip_corrupt), "obs_date", start, end))


def _day_of_file(name: F.Column) -> F.Column:
    return F.to_date(F.regexp_extract(name, _DAY_IN_NAME, 1), "yyyy-MM-dd")


def daily_file_rows(spark: SparkSession, path: str, skip_corrupt: bool
                    ) -> DataFrame:
    """Rows of flat daily files with their day, file and place in it."""
    columns = [f for f in schemas.OBSERVATIONS.fields
               if f.name not in ("seq", "obs_date")]
    # Declared, so that no file has to be readable to learn the columns.
    raw = _reader(spark, skip_corrupt).schema(StructType(columns)).parquet(
        path)
    # File names are percent-encoded except for '+'.
    name = F.expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    return raw.select("*", _day_of_file(name).alias("obs_date"),
                      F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.row_index").alias("_row"))


def number_in_files(rows: DataFrame) -> DataFrame:
    """Observation rows with ``seq`` counted per file and store."""
    w = Window.partitionBy("_file", "store_id").orderBy("_row")
    return rows.withColumn("seq", (F.row_number().over(w) - 1).cast("int")
                           ).select(*schemas.OBSERVATION_COLUMNS)


def daily_file_days(spark: SparkSession, path: str) -> DataFrame:
    """The day of every daily file of a folder, from its name alone."""
    files = (spark.read.format("binaryFile")
             .option("pathGlobFilter", "*.parquet").load(path))
    return (files.select(_day_of_file(F.col("path")).alias("obs_date"))
            .filter(F.col("obs_date").isNotNull()).distinct())


def filter_date_range(df: DataFrame, column: str, start=None,
                      end=None) -> DataFrame:
    """Inclusive range filter; a missing bound is unbounded."""
    start, end = as_date(start), as_date(end)
    if start is not None and end is not None and start > end:
        return df.limit(0)
    if start is not None:
        df = df.filter(F.col(column) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(column) <= F.lit(end))
    return df
