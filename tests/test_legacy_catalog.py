"""Legacy CSV tree parsing and store catalog decoding."""

import datetime as dt
import json
import os

import pytest

from waitline import schemas
from waitline.operators import catalog as cat_ops

HEADER = "time,wait_data,actual_wait_data,calls_data,new_tickets_data"


def files(spark, rows):
    """Legacy files made up for the test."""
    return spark.createDataFrame(rows, schemas.LEGACY_FILES)


def raw(spark, regions, pages):
    """Catalog pages made up for the test."""
    fetched = dt.datetime(2026, 3, 1)
    r = spark.createDataFrame(
        [(fetched, s, b) for s, b in regions], schemas.REGIONS_RAW)
    p = spark.createDataFrame(
        [(reg, i, fetched, s, b) for i, (reg, s, b) in enumerate(pages)],
        schemas.STORES_RAW)
    return r, p


def store(i, name, region, address, **extra):
    return {"id": i, "name": name, "region": region, "address": address,
            **extra}


def test_snapshot_and_store_changes(spark):
    old = spark.createDataFrame(
        [(1, "A", "N", None), (2, "B", "N", "x"), (3, "C", "S", "y")],
        schemas.STORES)
    same = spark.createDataFrame(
        [(3, "C", "S", "y"), (1, "A", "N", None), (2, "B", "N", "x")],
        schemas.STORES)
    assert cat_ops.snapshot_changes(old, same).count() == 0
    new = spark.createDataFrame(
        [(1, "A", "N", None), (2, "B", "N", " x"), (4, "D", "S", "z")],
        schemas.STORES)
    changes = {r.store_id: (r.change, r.fields)
               for r in cat_ops.store_changes(old, new).collect()}
    assert changes == {2: ("changed", ["address"]), 3: ("removed", []),
                       4: ("added", [])}
    sides = sorted((r.side, r.store_id)
                   for r in cat_ops.snapshot_changes(old, new).collect())
    assert sides == [("new", 2), ("new", 4), ("old", 2), ("old", 3)]


def _catalog_root(spark, folder, stores_rows, pages, regions=("North",)):
    """A data folder with a saved dimension and catalog pages, all made up
    for the test."""
    fetched = dt.datetime(2026, 3, 1)
    spark.createDataFrame(stores_rows, schemas.STORES).write.parquet(
        f"{folder}/stores.parquet")
    spark.createDataFrame(
        [(fetched, 200, json.dumps({"regions": list(regions)}))],
        schemas.REGIONS_RAW).write.parquet(f"{folder}/regions_raw.parquet")
    spark.createDataFrame(
        [("North", i, fetched, 200, json.dumps({"stores": p}))
         for i, p in enumerate(pages)],
        schemas.STORES_RAW).write.parquet(f"{folder}/stores_raw.parquet")
    return folder


def py_legacy(path, content):
    """A plain-Python statement of the legacy path and content rules."""
    import re
    m = re.fullmatch(r"data/([^/]+)/([^/]+)", path)
    out = {"status": None, "obs_date": None, "region": None,
           "store_id": None, "store_name": None, "rows": []}
    day = None
    if m and re.fullmatch(r"202\d-\d\d-\d\d", m.group(1)):
        try:
            day = dt.date.fromisoformat(m.group(1))
        except ValueError:
            day = None
    if day is None:
        out["status"] = "skipped_folder"
        return out
    out["obs_date"] = day
    name = m.group(2)
    parts = name[:-4].split("_", 2) if name.endswith(".csv") else []
    if len(parts) < 3:
        out["status"] = "skipped_name"
        return out
    out["region"], out["store_name"] = parts[0], parts[2]
    try:
        out["store_id"] = int(parts[1].strip())
    except ValueError:
        out["status"] = "rejected_id"
        return out
    text = content[1:] if content.startswith("\ufeff") else content
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    lines = [ln for ln in lines if ln != ""]
    header = lines[0].split(",") if lines else []

    def cell(cells, col):
        if col not in header:
            return None
        i = header.index(col)
        return cells[i] if i < len(cells) else None

    def num(v):
        if v is None or v == "" or v.lower() == "nan":
            return None
        try:
            return float(v)
        except ValueError:
            return "bad"
    for ln in lines[1:]:
        cells = ln.split(",")
        row = {"time": cell(cells, "time")}
        for c in ("wait_data", "actual_wait_data"):
            v = num(cell(cells, c))
            if v == "bad" or (v is not None and v != int(v)):
                out["status"], out["rows"] = "rejected_value", []
                return out
            row[c] = None if v is None else int(v)
        for c in ("calls_data", "new_tickets_data"):
            v = num(cell(cells, c))
            row[c] = None if v in (None, "bad") else v
        out["rows"].append(row)
    out["status"] = "accepted"
    return out
