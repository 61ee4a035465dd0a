"""Extract positions, versioned full-refresh tables and declared checks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import quality
from quarry.operators.keys import extract_positions
from quarry.sources import read_table, write_full_refresh


@pytest.mark.parametrize("dense", [True, False])
def test_extract_positions_is_the_rank_in_page_order(spark, dense):
    rng = random.Random(7)
    rows = []
    for page in [0, 1, 2, 5, 9000, 9001]:          # gaps in page numbers and two page blocks
        n = rng.randint(1, 40)
        positions = list(range(n)) if dense else sorted(rng.sample(range(200), n))
        rows += [(page, p, f"r{page}-{p}") for p in positions]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "page_no bigint, pos int, record string").repartition(5)
    got = {r["record"]: r["idx"] for r in extract_positions(df).collect()}
    want = {rec: i for i, (_, _, rec) in enumerate(sorted(rows))}
    assert got == want


def test_full_refresh_replaces_and_keeps_previous_on_failure(spark, scratch):
    write_full_refresh(spark.range(3), scratch, "t")
    write_full_refresh(spark.range(5), scratch, "t")
    assert read_table(spark, scratch, "t").count() == 5
    bad = spark.range(4).select((F.col("id") / F.lit(0)).cast("int").alias("id"))   # raises under ANSI
    with pytest.raises(Exception):
        write_full_refresh(bad, scratch, "t")
    assert read_table(spark, scratch, "t").count() == 5


def test_checks_find_planted_violations(spark):
    parent = spark.createDataFrame([("a",), ("b",)], "id string")
    child = spark.createDataFrame([("x", "a"), ("x", "z"), (None, None), ("y", "b")], "k string, ref string")
    rules = [("child", "k", "not_null"), ("child", "k", "unique"),
             ("child", "ref", "relationships", "parent", "id")]
    out = {(r["column_name"], r["check_name"]): (r["failures"], r["passed"])
           for r in quality.run_checks({"child": child, "parent": parent}, rules).collect()}
    assert out == {("k", "not_null"): (1, False), ("k", "unique"): (1, False),
                   ("ref", "relationships"): (1, False)}


def test_declared_rule_counts():
    assert len(quality.ELECTRICITY_RULES) == 22
    kinds = [r[2] for r in quality.LIBRARY_RULES]
    assert (len(kinds), kinds.count("unique"), kinds.count("not_null"), kinds.count("relationships")) == (54, 11, 31, 12)


def test_electricity_marts_written_only_when_checks_pass(spark, data_root, scratch):
    import os

    from quarry.plans import electricity
    d = os.path.join(data_root, "sf0.001")
    checks = electricity.electricity_marts_build(spark, d, scratch).collect()
    assert len(checks) == 22
    written = os.path.exists(os.path.join(scratch, "marts", "borough_yoy"))
    assert written == all(r["passed"] for r in checks)
    report = read_table(spark, scratch, "build_report").first()
    assert report.failed_checks == len(report.failures) == sum(not r["passed"] for r in checks)
    assert report.status == ("passed" if written else "failed")
    counts = {r.table_name: r.row_count for r in read_table(spark, f"{scratch}/raw", "load_report").collect()}
    assert counts == {name: read_table(spark, f"{scratch}/raw", name).count() for name in ("electric_bills", "monthly_load")}
    electricity.electricity_marts_build(spark, d, scratch, warn_only=True)
    assert read_table(spark, os.path.join(scratch, "marts"), "borough_yoy").count() == \
        electricity.borough_yoy(spark, d).count()


def test_checks_read_a_table_once_for_nulls_and_shuffle_counted_values(spark):
    child = spark.createDataFrame([(1, "a"), (9, None), (9, "b"), (None, None)], "k int, v string")
    parent = spark.createDataFrame([(1,), (2,)], "k int")
    nulls = quality.run_checks({"child": child}, [("child", "k", "not_null"), ("child", "v", "not_null")])
    assert nulls._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
    assert {r.column_name: r.failures for r in nulls.collect()} == {"k": 1, "v": 2}
    orphans = quality.run_checks({"child": child, "parent": parent}, [("child", "k", "relationships", "parent", "k")])
    assert orphans.first().failures == 2
    assert "Aggregate [k" in orphans._jdf.queryExecution().optimizedPlan().toString()
