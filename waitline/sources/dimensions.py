"""Store and opening-date dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waitline import schemas
from waitline.sources.sinks import CSV_FORMAT
from waitline.sources.tables import empty_frame, path_exists

_ISO_DATE = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\s*$"


def _read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """A dimension file as ``write_dimension`` writes it."""
    # No field equals this, so only a blank between commas becomes NULL.
    return (spark.read.options(**CSV_FORMAT, multiLine="true",
                               nullValue="\x00NULL").schema(schema).csv(path))


def load_open_dates_raw(spark: SparkSession, path: str) -> DataFrame:
    """The stored opening-date rows as text; a missing table is empty.

    Accepts the Parquet table or a CSV with a header (written by
    ``write_dimension``).
    """
    if not path_exists(spark, path):
        return empty_frame(spark, schemas.OPEN_DATES_RAW)
    if path.endswith(".csv"):
        df = _read_csv(spark, path, schemas.OPEN_DATES_RAW)
    else:
        df = spark.read.parquet(path)
    return df.select(F.col("store_id").cast("bigint").alias("store_id"),
                     F.col("earliest_date").cast("string")
                     .alias("earliest_date"))


def open_dates(raw: DataFrame) -> DataFrame:
    """One earliest date per store: the least parseable ``YYYY-MM-DD``.

    Text that is not such a date is ignored, and a store with no parseable
    date gives no row.  Aggregates partially before the shuffle.
    """
    parsed = F.when(F.col("earliest_date").rlike(_ISO_DATE),
                    F.try_to_date(F.trim(F.col("earliest_date")), "yyyy-MM-dd"))
    return (raw.select("store_id", parsed.alias("earliest_date"))
            .filter(F.col("store_id").isNotNull()
                    & F.col("earliest_date").isNotNull())
            .groupBy("store_id")
            .agg(F.min("earliest_date").alias("earliest_date")))


def load_stores(spark: SparkSession, path: str, csv: bool | None = None
                ) -> DataFrame:
    """Scan the store dimension (Parquet, or CSV with a header, told by the
    path's ending unless ``csv`` says it).  A missing dimension is an error:
    nothing can be identified without it."""
    if path.endswith(".csv") if csv is None else csv:
        return _read_csv(spark, path, schemas.STORES)
    return spark.read.parquet(path).select(*schemas.STORES.fieldNames())
