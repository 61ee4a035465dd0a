"""Electricity jobs over a folder of landed tables (bill_pages, grid_readings)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import electricity as ops
from quarry.operators import quality
from quarry.session import cut_lineage, work_path
from quarry.sources import read_landed, read_table, row_counts, write_full_refresh
from quarry.sources.archives import archive_month, month_range, rejected, unpack_archives


def bill_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "bill_pages")


def raw_bills(spark: SparkSession, data_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    return ops.raw_bill_envelope(bill_pages(spark, data_dir), loaded_at)


def bills_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stage_bills(raw_bills(spark, data_dir))


def billed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bills without their ids, which cost an extra pass and which no rollup reads."""
    return ops.stage_bills(ops.record_envelope(bill_pages(spark, data_dir)))


def grid_monthly_load(spark: SparkSession, data_dir: str, zone: str = "N.Y.C.",
                      start: str = "2010-01", end: str = "2025-12") -> DataFrame:
    return ops.monthly_zone_load(read_landed(spark, data_dir, "grid_readings"), zone, start, end)


def grid_archive_readings(spark: SparkSession, data_dir: str, zone: str = "N.Y.C.",
                          out_root: str | None = None) -> DataFrame:
    """Readings of one zone in the landed monthly archives.

    Archives and files that cannot be read are written to the table ``rejected_archives`` with the
    reason.  The archives are unpacked once; readings and rejects come from the same pass.
    """
    out_root = out_root or work_path(spark, "electricity", "archives")
    unpacked = cut_lineage(unpack_archives(read_landed(spark, data_dir, "grid_archives"), zone))
    write_full_refresh(rejected(unpacked), out_root, "rejected_archives")
    return unpacked.where("reason is null").select("archive", "file_name", "time_stamp", "zone_name", "load_mw")


def grid_archive_load(spark: SparkSession, data_dir: str, zone: str = "N.Y.C.", start: str = "2010-01",
                      end: str = "2025-12", out_root: str | None = None) -> DataFrame:
    """Load the landed archives into the raw monthly load table and report on every month asked for.

    Only archives named for one of these months are unpacked.  The table ``monthly_load`` has the
    months with readings; ``rejected_archives`` lists what could not be read.
    """
    out_root = out_root or work_path(spark, "electricity", "archive_load")
    landed = (read_landed(spark, data_dir, "grid_archives").withColumn("yyyymm", archive_month())
              .where(F.col("yyyymm").between(start.replace("-", ""), end.replace("-", ""))))
    unpacked = cut_lineage(unpack_archives(landed, zone))
    write_full_refresh(rejected(unpacked), out_root, "rejected_archives")
    report = cut_lineage(ops.archive_month_report(month_range(spark, start, end), landed, unpacked))
    write_full_refresh(report.where("reading_count > 0").select("year_month", "avg_load_mw", "max_load_mw"),
                       out_root, "monthly_load")
    return report


def monthly_load_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.stage_monthly_load(grid_monthly_load(spark, data_dir))


def development_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.development_monthly(billed_records(spark, data_dir))


def borough_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.borough_monthly(development_monthly(spark, data_dir))


def citywide_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.citywide_monthly(borough_monthly(spark, data_dir))


def development_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.development_panel(development_monthly(spark, data_dir))


def panel_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without bills inside each development's history; the panel's lags count rows, so each gap shifts them."""
    return ops.month_gaps(development_monthly(spark, data_dir))


def borough_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.borough_yoy(borough_monthly(spark, data_dir))


def citywide_vs_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both have one row a month and are read several times.
    return ops.citywide_vs_grid(cut_lineage(citywide_monthly(spark, data_dir)),
                                cut_lineage(grid_monthly_load(spark, data_dir)))


def trailing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    dm = cut_lineage(development_monthly(spark, data_dir))
    return ops.trailing_kpis(cut_lineage(ops.citywide_monthly(ops.borough_monthly(dm))), dm)


def bill_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bill_id_collisions(billed_records(spark, data_dir))


def bill_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.bill_parse_failures(bill_pages(spark, data_dir))


def models(raw: DataFrame, load: DataFrame) -> dict[str, DataFrame]:
    """Every model of the bill job, from the raw bills and monthly load; each is computed once and read by all others."""
    bills = cut_lineage(ops.stage_bills(raw))
    dm = cut_lineage(ops.development_monthly(bills))
    bm = cut_lineage(ops.borough_monthly(dm))
    city, load = cut_lineage(ops.citywide_monthly(bm)), cut_lineage(load)
    return {
        "bills_staged": bills,
        "monthly_load": ops.stage_monthly_load(load),
        "development_monthly": dm,
        "borough_monthly": bm,
        "citywide_monthly": city,
        "development_panel": cut_lineage(ops.development_panel(dm)),
        "borough_yoy": cut_lineage(ops.borough_yoy(bm)),
        "citywide_vs_grid": cut_lineage(ops.citywide_vs_grid(city, load)),
    }


def electricity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.run_checks(models(raw_bills(spark, data_dir), grid_monthly_load(spark, data_dir)),
                              quality.ELECTRICITY_RULES)


def electricity_raw_load(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         loaded_at: dt.datetime | None = None) -> DataFrame:
    """Land the raw bill envelope and the raw monthly load table (full refresh).

    Returns the raw bill envelope; both tables are written under ``out_root``
    (default: the session's shared checkpoint folder) replacing earlier versions,
    and the table ``load_report`` tells their row counts.
    """
    out_root = out_root or work_path(spark, "electricity", "raw")
    raw = raw_bills(spark, data_dir, loaded_at)
    load = grid_monthly_load(spark, data_dir)
    write_full_refresh(raw, out_root, "electric_bills")
    write_full_refresh(load, out_root, "monthly_load")
    written = {name: read_table(spark, out_root, name) for name in ("electric_bills", "monthly_load")}
    write_full_refresh(row_counts(written), out_root, "load_report")
    return written["electric_bills"]


def electricity_marts_build(spark: SparkSession, data_dir: str, out_root: str | None = None,
                            warn_only: bool = False) -> DataFrame:
    """Whole bill job: raw tables -> staging -> rollups -> three marts, gated by checks.

    The raw tables are (re)written first and everything downstream is read back
    from them, so a rerun after a stop starts from the raw tables.  The staged
    bills are checkpointed once (they feed every model and check).  Marts are
    written only when every check passes, or when ``warn_only`` is set.  The
    check rows are returned in any case; a failed run is logged as an error and
    stands in the table ``build_report``.
    """
    out_root = out_root or work_path(spark, "electricity")
    raw_root = f"{out_root}/raw"
    electricity_raw_load(spark, data_dir, raw_root)
    built = models(read_table(spark, raw_root, "electric_bills"), read_table(spark, raw_root, "monthly_load"))
    # One row per declared rule: a bounded result, so it is materialised once here.
    checks = quality.run_checks(built, quality.ELECTRICITY_RULES)
    results = spark.createDataFrame(checks.collect(), checks.schema)
    if quality.report_build(results, out_root, warn_only):
        for name in ("development_panel", "borough_yoy", "citywide_vs_grid"):
            write_full_refresh(built[name], f"{out_root}/marts", name)
    return results


def development_drilldown(spark: SparkSession, data_dir: str, developments: list[str] | None = None) -> DataFrame:
    """Panel rows of chosen developments (default: the one with the most bill lines).

    The default is found with a grouped count and a top-1 pick, so only one name
    reaches the driver; the slice itself is an IN filter on the panel.
    """
    from quarry.operators.reports import filter_members
    dm = development_monthly(spark, data_dir)
    if developments is None:
        top = (dm.groupBy("development_name").agg(F.sum("bill_count").alias("n"))
               .orderBy(F.col("n").desc(), F.col("development_name").asc()).limit(1).collect())
        developments = [r["development_name"] for r in top]
    return filter_members(ops.development_panel(dm), "development_name", developments)
