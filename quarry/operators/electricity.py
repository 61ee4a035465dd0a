"""Electricity bills and grid load: staging, monthly rollups and marts.

Bills arrive as JSON text records in a paged extract.  They are parsed once into
an all-string struct (a quoted number in a typed field would silently become
NULL), then each field gets its own lenient or strict typing.  The rollups are
chained GROUP BYs (development -> borough -> city), each reading the previous
level, so the partial/final aggregation of every step works on already reduced
rows.  Series marts use windows partitioned by their series key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import (
    blank_to_null, flag, half_away_round, lenient_date, lenient_double, lenient_int,
    lenient_long, month_start, pct_change, safe_ratio,
)
from quarry.operators.keys import extract_positions
from quarry.sources.archives import archive_month

# Keys of one bill record, in the extract's order.
BILL_KEYS = [
    "development_name", "borough", "account_name", "location", "meter_amr", "meter_scope",
    "tds", "edp", "rc_code", "funding_source", "amp", "vendor_name", "umis_bill_id",
    "revenue_month", "service_start_date", "service_end_date", "days", "meter_number",
    "estimated", "current_charges", "rate_class", "bill_analyzed", "consumption_kwh",
    "kwh_charges", "consumption_kw", "kw_charges", "other_charges",
]
BILL_RECORD_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in BILL_KEYS])

# Text columns kept as written, with '' turned into NULL.
BILL_TEXT_COLUMNS = [
    "development_name", "borough", "account_name", "location", "meter_amr", "meter_scope",
    "rc_code", "funding_source", "amp", "vendor_name", "meter_number", "rate_class",
]
# The six additive measures of a bill.
MEASURES = ["consumption_kwh", "consumption_kw", "current_charges", "kwh_charges",
            "kw_charges", "other_charges"]
# Lenient fields: record key -> (staged column, parser).
LENIENT_FIELDS = {
    "tds": ("tds", lenient_int),
    "edp": ("edp", lenient_int),
    "umis_bill_id": ("umis_bill_id", lenient_long),
    "days": ("billing_days", lenient_int),
    "service_start_date": ("service_start_date", lenient_date),
    "service_end_date": ("service_end_date", lenient_date),
    "current_charges": ("current_charges", lenient_double),
    "consumption_kwh": ("consumption_kwh", lenient_double),
    "kwh_charges": ("kwh_charges", lenient_double),
    "consumption_kw": ("consumption_kw", lenient_double),
    "kw_charges": ("kw_charges", lenient_double),
    "other_charges": ("other_charges", lenient_double),
}

STAGED_BILL_COLUMNS = [
    "bill_id", "development_name", "borough", "account_name", "location", "meter_amr",
    "meter_scope", "tds", "edp", "rc_code", "funding_source", "amp", "vendor_name",
    "umis_bill_id", "revenue_month", "service_start_date", "service_end_date", "billing_days",
    "meter_number", "is_estimated", "current_charges", "rate_class", "is_bill_analyzed",
    "consumption_kwh", "kwh_charges", "consumption_kw", "kw_charges", "other_charges",
    "loaded_at",
]

DEFAULT_LOADED_AT = dt.datetime(2026, 1, 10, 0, 0, 0, tzinfo=dt.timezone.utc)


def loaded_at_literal(loaded_at: dt.datetime | None = None):
    """One UTC load time for a whole table, as a timestamp literal."""
    value = loaded_at or DEFAULT_LOADED_AT
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit((value - epoch) // dt.timedelta(microseconds=1)))


def raw_bill_envelope(bill_pages: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Raw bill envelope (id, data, loaded_at).

    id = the record's umis_bill_id text as written ('None' when the key is
    absent), '-', and the record's 0-based position in the whole extract; bill
    ids repeat, positions make the id unique.  data is the record text itself.
    """
    with_idx = extract_positions(bill_pages.select("page_no", "pos", "record"))
    prefix = F.coalesce(
        F.from_json("record", T.StructType([T.StructField("umis_bill_id", T.StringType())]))["umis_bill_id"],
        F.lit("None"))
    return with_idx.select(
        F.concat(prefix, F.lit("-"), F.col("idx").cast("string")).alias("id"),
        F.col("record").alias("data"),
        loaded_at_literal(loaded_at).alias("loaded_at"),
    )


def record_envelope(bill_pages: DataFrame) -> DataFrame:
    """Raw envelope with an empty id, for jobs that read only what the records say."""
    return bill_pages.select(F.lit("").alias("id"), F.col("record").alias("data"), loaded_at_literal().alias("loaded_at"))


def stage_bills(raw: DataFrame) -> DataFrame:
    """Typed view over every raw bill (repeats kept)."""
    rec = F.from_json("data", BILL_RECORD_SCHEMA)
    parsed = raw.select(F.col("id").alias("bill_id"), rec.alias("r"), "loaded_at")
    cols = {"bill_id": F.col("bill_id"), "loaded_at": F.col("loaded_at")}
    for name in BILL_TEXT_COLUMNS:
        cols[name] = blank_to_null(F.col("r")[name])
    for key, (name, parse) in LENIENT_FIELDS.items():
        cols[name] = parse(F.col("r")[key])
    cols["revenue_month"] = month_start(F.col("r")["revenue_month"])
    cols["is_estimated"] = flag(F.col("r")["estimated"], "Y")
    cols["is_bill_analyzed"] = flag(F.col("r")["bill_analyzed"], "Yes")
    return parsed.select(*[cols[c].alias(c) for c in STAGED_BILL_COLUMNS])


def bill_parse_failures(bill_pages: DataFrame) -> DataFrame:
    """Fields present with non-empty text that lenient typing turned into NULL."""
    rec = F.from_json("record", BILL_RECORD_SCHEMA)
    parsed = bill_pages.select("page_no", "pos", rec.alias("r"))
    checks = F.array(*[
        F.struct(F.lit(key).alias("field"), F.col("r")[key].alias("raw_value"),
                 parse(F.col("r")[key]).isNull().alias("failed"))
        for key, (_, parse) in LENIENT_FIELDS.items()
    ])
    return (parsed.select("page_no", "pos", F.inline(checks))
            .where(F.col("raw_value").isNotNull() & (F.col("raw_value") != "") & F.col("failed"))
            .select("page_no", "pos", "field", "raw_value"))


def monthly_zone_load(readings: DataFrame, zone: str = "N.Y.C.", start: str = "2010-01",
                      end: str = "2025-12") -> DataFrame:
    """Monthly mean and peak load of one zone; the month is the archive's YYYYMM.

    The zone and month-range predicates are plain column filters, so they reach
    the Parquet scan before anything is grouped.
    """
    ym = F.concat(F.substring("archive", 1, 4), F.lit("-"), F.substring("archive", 5, 2))
    return (readings.where(F.col("zone_name") == F.lit(zone))
            .select(ym.alias("year_month"), "load_mw")
            .where((F.col("year_month") >= F.lit(start)) & (F.col("year_month") <= F.lit(end)))
            .groupBy("year_month")
            .agg(F.avg("load_mw").alias("avg_load_mw"), F.max("load_mw").alias("max_load_mw")))


def archive_month_report(months: DataFrame, archives: DataFrame, unpacked: DataFrame) -> DataFrame:
    """One row for each of ``months`` (yyyymm): landed archives, rejects, readings, mean and peak load."""
    landed = archives.groupBy("yyyymm").agg(F.count("*").alias("archive_count"))
    load = (unpacked.groupBy(archive_month().alias("yyyymm"))
            .agg(F.count("reason").alias("rejected_count"), F.count_if(F.col("reason").isNull()).alias("reading_count"),
                 F.avg("load_mw").alias("avg_load_mw"), F.max("load_mw").alias("max_load_mw")))
    return (months.join(landed, "yyyymm", "left").join(load, "yyyymm", "left")
            .select(F.concat_ws("-", F.substring("yyyymm", 1, 4), F.substring("yyyymm", 5, 2)).alias("year_month"),
                    *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
                      for name in ("archive_count", "rejected_count", "reading_count")], "avg_load_mw", "max_load_mw"))


def stage_monthly_load(raw_load: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Typed monthly grid-load records: month text to a month date, numbers as doubles."""
    return raw_load.select(
        month_start("year_month").alias("revenue_month"),
        F.col("avg_load_mw").cast("double").alias("avg_load_mw"),
        F.col("max_load_mw").cast("double").alias("max_load_mw"),
        loaded_at_literal(loaded_at).alias("loaded_at"),
    )


def development_monthly(bills: DataFrame) -> DataFrame:
    """One row per (development_name, borough, revenue_month) of named bills.

    dominant_rate_class is the most frequent non-null rate class, ties to the
    smallest text; ``mode(..., deterministic=True)`` gives exactly that.
    """
    keys = ["development_name", "borough", "revenue_month"]
    return (bills.where(F.col("development_name").isNotNull())
            .groupBy(*keys)
            .agg(*[F.sum(m).alias(m) for m in MEASURES],
                 F.count(F.lit(1)).alias("bill_count"),
                 F.mode("rate_class", True).alias("dominant_rate_class"),
                 F.avg("billing_days").alias("avg_billing_days")))


def borough_monthly(dev_monthly: DataFrame) -> DataFrame:
    """Borough-by-month sums with the number of distinct developments."""
    return (dev_monthly.groupBy("borough", "revenue_month")
            .agg(*[F.sum(m).alias(m) for m in MEASURES],
                 F.count_distinct("development_name").alias("development_count")))


def citywide_monthly(bor_monthly: DataFrame) -> DataFrame:
    """City-wide monthly sums; development counts are summed over boroughs."""
    return (bor_monthly.groupBy("revenue_month")
            .agg(*[F.sum(m).alias(m) for m in MEASURES],
                 F.sum("development_count").cast("bigint").alias("development_count")))


def development_panel(dev_monthly: DataFrame) -> DataFrame:
    """Forecast panel: calendar parts, lags 1 and 12 (rows) and a trailing 3-row mean.

    The window is partitioned by development name only, ordered by month and then
    borough (NULL last), so a development billed under two boroughs is one series.
    """
    w = Window.partitionBy("development_name").orderBy(
        F.col("revenue_month").asc(), F.col("borough").asc_nulls_last())
    return dev_monthly.select(
        "*",
        F.month("revenue_month").alias("month_of_year"),
        F.year("revenue_month").alias("year"),
        F.lag("consumption_kwh", 1).over(w).alias("lag_1_kwh"),
        F.lag("consumption_kwh", 12).over(w).alias("lag_12_kwh"),
        F.avg("consumption_kwh").over(w.rowsBetween(-3, -1)).alias("rolling_mean_3_kwh"),
    )


def borough_yoy(bor_monthly: DataFrame) -> DataFrame:
    """Borough mart: kWh twelve rows back in the borough series and the percent change."""
    w = Window.partitionBy("borough").orderBy("revenue_month")
    prior = F.lag("consumption_kwh", 12).over(w)
    return (bor_monthly.withColumn("consumption_kwh_prior_year", prior)
            .withColumn("consumption_yoy_pct",
                        pct_change("consumption_kwh", "consumption_kwh_prior_year", 2)))


def rebase_index(df: DataFrame, cols: dict[str, str], order: str, digits: int = 2) -> DataFrame:
    """Divide each column by its own first non-null value (in ``order``) times 100.

    Each base is a scalar subquery (a single-row min_by aggregate), which Spark
    evaluates once and inlines as a value; no join is needed.
    """
    out = df
    for src, dst in cols.items():
        base = df.agg(F.min_by(F.col(src), F.when(F.col(src).isNotNull(), F.col(order)))).scalar()
        out = out.withColumn(dst, half_away_round(safe_ratio(F.col(src), base) * F.lit(100.0), digits))
    return out


def citywide_vs_grid(city: DataFrame, monthly_load: DataFrame) -> DataFrame:
    """City bill kWh beside the zone's grid load per month, indexed and year over year.

    Both inputs have one row per month, so the YoY window over all months runs on
    at most a few hundred rows per century of data.
    """
    bills = city.select("revenue_month", F.col("consumption_kwh").alias("bills_kwh"))
    grid = monthly_load.select(month_start("year_month").alias("revenue_month"),
                               F.col("avg_load_mw").alias("grid_avg_load_mw"))
    joined = bills.join(grid, "revenue_month", "full")
    indexed = rebase_index(joined, {"bills_kwh": "bills_index", "grid_avg_load_mw": "grid_index"},
                           "revenue_month")
    w = Window.orderBy("revenue_month")
    return indexed.select(
        "revenue_month", "bills_kwh", "grid_avg_load_mw", "bills_index", "grid_index",
        pct_change(F.col("bills_kwh"), F.lag("bills_kwh", 12).over(w), 2).alias("bills_yoy_pct"),
        pct_change(F.col("grid_avg_load_mw"), F.lag("grid_avg_load_mw", 12).over(w), 2).alias("grid_yoy_pct"),
    )


def trailing_kpis(city: DataFrame, dev_monthly: DataFrame, months: int = 12) -> DataFrame:
    """Headline figures over the trailing and prior twelve months, plus developments ever billed."""
    latest = city.agg(F.max("revenue_month")).scalar()
    lo1 = F.add_months(latest, -months)
    lo2 = F.add_months(latest, -2 * months)
    in_trailing = (F.col("revenue_month") > lo1) & (F.col("revenue_month") <= latest)
    in_prior = (F.col("revenue_month") > lo2) & (F.col("revenue_month") <= lo1)
    devs = dev_monthly.agg(F.count_distinct("development_name")).scalar()
    sums = city.agg(
        F.max("revenue_month").alias("latest_month"),
        F.coalesce(F.sum(F.when(in_trailing, F.col("consumption_kwh"))), F.lit(0.0)).alias("trailing_kwh"),
        F.coalesce(F.sum(F.when(in_trailing, F.col("current_charges"))), F.lit(0.0)).alias("trailing_cost"),
        F.coalesce(F.sum(F.when(in_prior, F.col("consumption_kwh"))), F.lit(0.0)).alias("prior_kwh"),
    )
    return sums.select(
        "latest_month", "trailing_kwh", "trailing_cost", "prior_kwh",
        pct_change("trailing_kwh", "prior_kwh", None).alias("yoy_pct"),
        devs.cast("bigint").alias("development_count"))


def bill_id_collisions(bills: DataFrame) -> DataFrame:
    """Billing-account ids on more than one bill line, with months and developments spanned."""
    return (bills.where(F.col("umis_bill_id").isNotNull())
            .groupBy("umis_bill_id")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("revenue_month").alias("month_count"),
                 F.count_distinct("development_name").alias("development_count"))
            .where(F.col("line_count") > 1))


def month_gaps(dev_monthly: DataFrame) -> DataFrame:
    """Unbroken runs of months without bills between a development's first and last billed month."""
    months = dev_monthly.select("development_name", "revenue_month").distinct()
    before = F.lag("revenue_month").over(Window.partitionBy("development_name").orderBy("revenue_month"))
    missing = F.months_between("revenue_month", "before").cast("int") - 1
    return (months.withColumn("before", before).withColumn("missing_months", missing).where("missing_months > 0")
            .select("development_name", F.add_months("before", 1).alias("gap_start"),
                    F.add_months("revenue_month", -1).alias("gap_end"), "missing_months"))
