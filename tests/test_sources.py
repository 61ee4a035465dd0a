"""Landed-file readers: JSON array pages, cursor pages, zipped CSV archives, month spines."""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.market import equity_bars, normalize_prices
from quarry.operators.reports import filter_members, ordered_report
from quarry.sources.api_pages import read_cursor_pages, read_offset_pages
from quarry.sources.archives import month_range, read_zipped_csv


def test_offset_pages_keep_extract_order(spark, scratch):
    pages = {0: [{"a": "1"}, {"a": "2"}], 1: [{"a": "3"}], 2: []}
    for n, items in pages.items():
        with open(os.path.join(scratch, f"page-{n:05d}.json"), "w") as fh:
            json.dump(items, fh)
    rows = sorted((r["page_no"], r["pos"], json.loads(r["record"])["a"])
                  for r in read_offset_pages(spark, scratch).collect())
    assert rows == [(0, 0, "1"), (0, 1, "2"), (1, 0, "3")]


def test_cursor_pages_are_tagged_with_their_parent(spark, scratch):
    for pid, pages in {"p1": [[{"x": 1}, {"x": 2}], [{"x": 3}]], "p2": [[]]}.items():
        folder = os.path.join(scratch, f"playlist_id={pid}")
        os.makedirs(folder)
        for n, items in enumerate(pages):
            with open(os.path.join(folder, f"page-{n}.json"), "w") as fh:
                json.dump({"items": items, "next": None}, fh)
    rows = sorted((r["playlist_id"], r["page_no"], r["pos"], json.loads(r["body"])["x"])
                  for r in read_cursor_pages(spark, scratch).collect())
    assert rows == [("p1", 0, 0, 1), ("p1", 0, 1, 2), ("p1", 1, 0, 3)]


def test_zipped_csv_archives(spark, scratch):
    header = "Time Stamp,Time Zone,Name,PTID,Load\n"
    def day(d, rows):
        return header + "".join(f"{d} 00:{m:02d}:00,EST,{z},{p},{v}\n" for m, z, p, v in rows)
    with zipfile.ZipFile(os.path.join(scratch, "20240101pal_csv.zip"), "w") as zf:
        zf.writestr("20240101pal.csv", day("01/01/2024", [(0, "N.Y.C.", 61761, "5000.5"), (5, "WEST", 61752, "900")]))
        zf.writestr("20240102pal.csv", day("01/02/2024", [(0, "N.Y.C.", 61761, "")]))
        zf.writestr("empty.csv", "")
    with open(os.path.join(scratch, "20240201pal_csv.zip"), "wb") as fh:
        fh.write(b"not a zip")                   # a broken archive, made up for the test
    unpacked = read_zipped_csv(spark, scratch, "N.Y.C.").collect()
    rows = sorted((r.archive, r.file_name, r.time_zone, r.zone_name, r.ptid, r.load_mw or 0) for r in unpacked
                  if r.reason is None)
    assert rows == [("20240101pal_csv.zip", "20240101pal.csv", "EST", "N.Y.C.", 61761, 5000.5),
                    ("20240101pal_csv.zip", "20240102pal.csv", "EST", "N.Y.C.", 61761, 0)]
    assert sorted((r.archive, r.file_name or "") for r in unpacked if r.reason) == [
        ("20240101pal_csv.zip", "empty.csv"), ("20240201pal_csv.zip", "")]


def test_month_range(spark):
    assert [r[0] for r in month_range(spark, "2023-11", "2024-02").collect()] == ["202311", "202312", "202401", "202402"]
    assert month_range(spark, "2024-03", "2024-01").count() == 0


def test_normalize_prices_and_equity_bars(spark):
    wide = spark.createDataFrame([(dt.datetime(2024, 1, 2), 1.0, 2.0, float("nan"), 4.0)],
                                 "Date timestamp_ntz, `Close|AAA` double, `Close|BBB` double, "
                                 "`Open|AAA` double, `Open|BBB` double")
    long = {r["symbol"]: r for r in normalize_prices(wide).collect()}
    assert long["AAA"]["close"] == 1.0 and long["BBB"]["open"] == 4.0 and long["AAA"]["open"] != long["AAA"]["open"]
    with pytest.raises(ValueError):
        normalize_prices(spark.createDataFrame([(1.0,)], "volume double"))
    assert normalize_prices(spark.createDataFrame([(3.0,)], "price double"), symbol="X").first()["close"] == 3.0
    t0 = dt.datetime(2024, 1, 1)
    bars = spark.createDataFrame(
        [("AAA", t0 + dt.timedelta(days=i), 1.0, 2.0, 0.5, float(i), 10, t0 + dt.timedelta(days=i + 1))
         for i in range(70)],
        "symbol string, bar_ts timestamp_ntz, open double, high double, low double, close double, "
        "volume bigint, ingested_at timestamp_ntz")
    monthly = equity_bars(bars, ["AAA"], "1mo", "1wk", as_of=dt.datetime(2024, 3, 1))
    assert monthly.agg(F.sum("bar_count")).first()[0] == 29    # Feb 2024 has 29 days
    assert equity_bars(bars, ["ZZZ"], "max", "1d").count() == 0


def test_member_filter_and_ordered_report(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None), ("c", 3.0)], "k string, v double")
    assert [r["k"] for r in ordered_report(df, [("v", "desc")]).collect()] == ["c", "a", "b"]
    assert [r["k"] for r in ordered_report(df, [("v", "asc")]).collect()] == ["a", "c", "b"]
    assert sorted(r["k"] for r in filter_members(df, "k", ["a", "c"]).collect()) == ["a", "c"]
