"""Scalar expressions: lenient parsing, rounding, ratios, release years, keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions import (
    blank_to_null, half_away_round, lenient_date, lenient_double, lenient_int, lenient_long, pct_change,
    release_year, safe_ratio,
)
from quarry.operators.keys import composite_key


def test_lenient_numbers(spark):
    # Junk values of the kind landed extracts carry (made up for the test).
    texts = ["12", "-3.5", "30.5", "-2.5", "12e3", ".5", "N/A", "1,204", "", "x", "3O", "1.5d", "Infinity", None,
             "99999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", lenient_double("t").alias("d"), lenient_int("t").alias("i"),
                     lenient_long("t").alias("l")).collect()
    got = {r["t"]: (r["d"], r["i"], r["l"]) for r in rows}
    assert got["12"] == (12.0, 12, 12)
    assert got["-3.5"] == (-3.5, -4, -4)
    assert got["30.5"] == (30.5, 31, 31)
    assert got["-2.5"] == (-2.5, -3, -3)
    assert got["12e3"] == (12000.0, 12000, 12000)
    assert got[".5"] == (0.5, 1, 1)
    for junk in ["N/A", "1,204", "", "x", "3O", "1.5d", "Infinity", None]:
        assert got[junk] == (None, None, None), junk
    assert got["99999999999"] == (99999999999.0, None, 99999999999)


def test_dates_blanks_and_years(spark):
    df = spark.createDataFrame(
        [("2024-02-20T00:00:00.000", "", "1997-05-16"), ("2024-02-30T00:00:00.000", "A", "0000"),
         ("junk", None, "19x7"), (None, " ", "2001-05")], "d string, b string, r string")
    rows = df.select(lenient_date("d").alias("d"), blank_to_null("b").alias("b"),
                     release_year("r").alias("y")).collect()
    assert [r["d"] for r in rows] == [dt.date(2024, 2, 20), None, None, None]
    assert [r["b"] for r in rows] == [None, "A", None, " "]
    assert [r["y"] for r in rows] == [1997, 0, None, 2001]


def test_half_away_rounding_and_ratios(spark):
    df = spark.createDataFrame([(57.0, 800.0), (5.0, 2.0), (-5.0, 2.0), (1.0, 0.0), (None, 1.0)], "a double, b double")
    rows = df.select(half_away_round(safe_ratio("a", "b"), 4).alias("r4"),
                     half_away_round(safe_ratio("a", "b"), 0).alias("r0"),
                     pct_change("a", "b", 2).alias("pct")).collect()
    assert rows[0]["r4"] == 0.0712          # 0.07125 is stored just below the tie
    assert (rows[1]["r0"], rows[2]["r0"]) == (3.0, -3.0)
    assert rows[3]["r4"] is None and rows[3]["pct"] is None
    assert rows[4]["r4"] is None
    assert rows[1]["pct"] == 150.0


def test_composite_key_writes_none(spark):
    df = spark.createDataFrame([("p", None, "2020-01-01T00:00:00Z")], "a string, b string, c string")
    assert df.select(composite_key(F.col("a"), F.col("b"), F.col("c")).alias("k")).first()["k"] == \
        "p:None:2020-01-01T00:00:00Z"
