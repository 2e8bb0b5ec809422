"""Writers of the observation store and the dimension snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter

from waitline.schemas import OBSERVATION_COLUMNS

BOM = "\ufeff"  # UTF-8 byte-order mark written before the header

# Quotes are doubled, as CSV readers expect, and text may hold line breaks.
# An empty text is written as "", a NULL as nothing between the commas.
CSV_FORMAT = {"header": "true", "encoding": "UTF-8", "lineSep": "\n",
              "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false"}


def write_observations(df: DataFrame, path: str, arranged: bool = False,
                       extra: list[str] | None = None,
                       tasks: int | None = None) -> None:
    """Write observations partitioned by ``obs_date``, replacing only the
    days present in ``df`` (dynamic partition overwrite).

    Rows are range-partitioned on ``(obs_date, store_id)`` and sorted, so a
    large day is spread over many tasks (never one task per day), each task
    writes files for only one or two days, and every file holds whole
    store-days in ``seq`` order.  ``arranged`` rows are in such ranges
    already and are not shuffled again.  ``extra`` names further columns to
    write.  ``tasks`` is the number of ranges; by default Spark chooses it.
    """
    rows = df.select(*OBSERVATION_COLUMNS, *(extra or []))
    if not arranged:
        number = [] if tasks is None else [tasks]
        rows = rows.repartitionByRange(*number, "obs_date", "store_id")
    (rows.sortWithinPartitions("obs_date", "store_id", "seq")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("obs_date")
     .parquet(path))


def _replace_file(writer: DataFrameWriter, source: str, path: str, spark
                  ) -> None:
    """Write one file in ``source`` format beside ``path``, then rename it.

    The rename replaces the file before it in one step, so readers see the
    old snapshot or the new one, and a write that fails leaves the old one.
    Unless ``path`` is a file, it is a folder with that file in it.
    """
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = hadoop.Path(path)
    fs = target.getFileSystem(conf)

    def data_files(folder) -> list:
        return [f.getPath() for f in fs.listStatus(folder)
                if not f.getPath().getName().startswith(("_", "."))]
    if not fs.exists(target):
        target = hadoop.Path(target, f"part-00000.{source}")
    elif fs.getFileStatus(target).isDirectory():
        target, = data_files(target) or [
            hadoop.Path(target, f"part-00000.{source}")]
    staged = hadoop.Path(f"{path.rstrip('/')}.{uuid.uuid4().hex}.tmp")
    try:
        writer.format(source).save(staged.toString())
        new, = data_files(staged)
        fs.mkdirs(target.getParent())
        rename = getattr(hadoop, "Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), conf).rename(
            fs.makeQualified(new), fs.makeQualified(target), options)
    finally:
        fs.delete(staged, True)


def write_dimension(df: DataFrame, path: str, sort_key: str = "store_id",
                    parquet: bool = False) -> None:
    """Replace a dimension snapshot as one file of rows sorted by
    ``sort_key``: CSV with a header and byte-order mark, or Parquet.

    Text is kept exactly, and ``CSV_FORMAT`` tells NULL from empty text.
    Dimensions are small by nature (one row per store); the single file is
    what their consumers expect.
    """
    rows = df.repartition(1).sortWithinPartitions(sort_key)
    if parquet:
        _replace_file(rows.write, "parquet", path, df.sparkSession)
        return
    first = df.columns[0]
    _replace_file(rows.withColumnRenamed(first, BOM + first).write.options(
        **CSV_FORMAT, emptyValue='""'), "csv", path, df.sparkSession)
