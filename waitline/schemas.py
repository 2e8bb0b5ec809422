"""Declared schemas of the stored and landed tables."""

from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

METRICS = ["wait_data", "actual_wait_data", "calls_data", "new_tickets_data"]
WAIT_METRICS = ["wait_data", "actual_wait_data"]
COUNT_METRICS = ["calls_data", "new_tickets_data"]

# Stored order of the observation columns.
OBSERVATION_COLUMNS = ["region", "store_id", "store_name", "time", *METRICS,
                       "seq", "obs_date"]

OBSERVATIONS = StructType([
    StructField("region", StringType()),
    StructField("store_id", LongType()),
    StructField("store_name", StringType()),
    StructField("time", StringType()),
    StructField("wait_data", LongType()),
    StructField("actual_wait_data", LongType()),
    StructField("calls_data", DoubleType()),
    StructField("new_tickets_data", DoubleType()),
    StructField("seq", IntegerType()),
    StructField("obs_date", DateType()),
])

STORES = StructType([
    StructField("store_id", LongType()),
    StructField("store_name", StringType()),
    StructField("region", StringType()),
    StructField("address", StringType()),
])

OPEN_DATES_RAW = StructType([
    StructField("store_id", LongType()),
    StructField("earliest_date", StringType()),
])

OPEN_DATES = StructType([
    StructField("store_id", LongType()),
    StructField("earliest_date", DateType()),
])

RESPONSES = StructType([
    StructField("store_id", LongType()),
    StructField("chunk_start", DateType()),
    StructField("chunk_end", DateType()),
    StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
])

REGIONS_RAW = StructType([
    StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
])

STORES_RAW = StructType([
    StructField("region", StringType()),
    StructField("page", IntegerType()),
    StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("body", StringType()),
])

LEGACY_FILES = StructType([
    StructField("path", StringType()),
    StructField("content", StringType()),
])

DECODED_RESPONSES = StructType([
    StructField("store_id", LongType()),
    StructField("chunk_start", DateType()),
    StructField("chunk_end", DateType()),
    StructField("fetched_at", TimestampType()),
    StructField("status", IntegerType()),
    StructField("failed", BooleanType()),
    StructField("times", ArrayType(StringType())),
    *[StructField(m, ArrayType(DoubleType())) for m in METRICS],
    StructField("null_keys", ArrayType(StringType())),
])

RESPONSE_KEY = ["store_id", "chunk_start", "chunk_end"]
