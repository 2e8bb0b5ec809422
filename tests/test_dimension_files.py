"""Dimension snapshots read back exactly and survive a failed write."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from waitline import schemas
from waitline.operators.catalog import snapshot_changes
from waitline.sources.dimensions import load_open_dates_raw, load_stores
from waitline.sources.sinks import write_dimension

# Made-up stores whose texts are hard to write as CSV.
STORES = [
    (3, "", "North", None), (1, 'The "Old" Mill', "North", " 1, Main St "),
    (2, "two\nlines", None, "a\r\nb"), (4, '"', "", "\\"), (5, None, "x", '""'),
    (6, 'ends with \\"', ",", "\t"), (2**40, "　店（本）", "East", "#1"),
    (7, "NULL", "null", "\r"), (4, '"', "", "\\"),
]


@pytest.fixture()
def stores(spark):
    return spark.createDataFrame(STORES, schemas.STORES)


@pytest.mark.parametrize("name", ["stores.csv", "stores"])
def test_written_dimension_reads_back_equal(spark, scratch, stores, name):
    path = f"{scratch}/new folder/{name}"
    for _ in range(2):
        write_dimension(stores, path)
        again = load_stores(spark, path, csv=True)
        assert snapshot_changes(stores, again).isEmpty()
    part, = (f for f in os.listdir(path) if not f.startswith((".", "_")))
    with open(f"{path}/{part}", encoding="utf-8-sig", newline="") as file:
        rows = list(csv.DictReader(file))
    assert sorted((int(r["store_id"]), r["store_name"]) for r in rows) == \
        sorted((i, n or "") for i, n, *_ in STORES)


def test_failed_write_keeps_the_old_snapshot(spark, scratch, stores):
    path = f"{scratch}/stores.csv"
    write_dimension(stores, path)
    broken = stores.withColumn("store_name", F.raise_error(F.lit("no name")))
    with pytest.raises(Exception, match="no name"):
        write_dimension(broken, path)
    assert snapshot_changes(stores, load_stores(spark, path)).isEmpty()
    assert [f for f in os.listdir(scratch) if not f.startswith(".")] == [
        "stores.csv"]


def test_earlier_files_are_replaced(spark, scratch, stores):
    folder, file = f"{scratch}/folder.csv", f"{scratch}/file.csv"
    stores.limit(2).repartition(1).write.option("header", True).csv(folder)
    with open(file, "w", encoding="utf-8") as out:
        out.write("store_id,store_name,region,address\n1,a,b,c\n")
    for path in (folder, file):
        write_dimension(stores, path)
        assert load_stores(spark, path).count() == len(STORES)
    assert os.path.isfile(file)


def test_parquet_snapshot(spark, scratch):
    path = f"{scratch}/open_dates.parquet"
    for day in ("2025-01-01", "2025-01-02"):
        write_dimension(spark.createDataFrame(
            [(2, day), (1, day)], schemas.OPEN_DATES_RAW), path, parquet=True)
        assert [tuple(r) for r in load_open_dates_raw(spark, path).collect()
                ] == [(1, day), (2, day)]
