"""Streaming jobs: bill rollup, grid load, play-history merge and the latest-signal snapshot."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import electricity as elec
from quarry.operators import library as lib
from quarry.operators import market as mkt
from quarry.operators.keys import composite_key
from quarry.session import work_path
from quarry.sources.sinks import current_version, is_committed, read_table, write_version
from quarry.streaming.upsert import batch_version, read_stream, run_available, upsert


def _root(spark: SparkSession, job: str, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "streams", job, tag)


def bill_stream_monthly(spark: SparkSession, data_dir: str, out_root: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Keep the development-month rollup current while bill pages land.

    Bills are staged per micro-batch (stateless); the rollup is a streaming
    aggregation whose per-key state lives in the checkpointed state store, so a
    late bill for an old month updates that month and a replayed batch is not
    counted twice.  No watermark: late bills are never dropped, and the state
    holds one entry per development-month (the size of the output itself).
    Each batch's changed rows are upserted into the output table.
    """
    root = out_root or _root(spark, "bill_stream_monthly", data_dir)
    pages = read_stream(spark, data_dir, "bill_pages", max_files)
    rollup = elec.development_monthly(elec.stage_bills(elec.record_envelope(pages)))
    keys = ["development_name", "borough", "revenue_month"]
    run_available(rollup, f"{root}/_checkpoint",
                  lambda df, batch_id: upsert(df, root, "development_monthly", keys, batch_id))
    return read_table(spark, root, "development_monthly")


def grid_stream_monthly_load(spark: SparkSession, data_dir: str, out_root: str | None = None,
                             zone: str = "N.Y.C.", max_files: int | None = None) -> DataFrame:
    """Maintain the monthly zone load from readings arriving as a stream of files."""
    root = out_root or _root(spark, "grid_stream_monthly_load", data_dir)
    readings = read_stream(spark, data_dir, "grid_readings", max_files)
    monthly = elec.monthly_zone_load(readings, zone)
    run_available(monthly, f"{root}/_checkpoint",
                  lambda df, batch_id: upsert(df, root, "monthly_load", ["year_month"], batch_id))
    return read_table(spark, root, "monthly_load")


def play_history_merge(spark: SparkSession, data_dir: str, out_root: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """Merge landed play-history pages into the staged play table without duplicates.

    A streaming de-duplication on the composite play id keeps the first
    occurrence; the exactly-once file sink appends only new ids.
    """
    root = out_root or _root(spark, "play_history_merge", data_dir)
    items = lib.usable_items(lib.play_items(read_stream(spark, data_dir, "play_entries", max_files)))
    track_id = F.from_json("track", lib.TRACK_KEYS)["id"]
    plays = items.select(composite_key(track_id, F.col("played_at")).alias("recently_played_id"),
                         track_id.alias("track_id"),
                         F.regexp_replace("played_at", "Z$", "").try_cast("timestamp_ntz").alias("played_at"))
    query = (plays.dropDuplicates(["recently_played_id"]).writeStream.format("parquet")
             .option("path", f"{root}/recently_played").option("checkpointLocation", f"{root}/_checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{root}/recently_played")


def latest_signal_snapshot(spark: SparkSession, data_dir: str, out_root: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Keep each symbol's newest signal row current while bar deliveries stream in.

    Per micro-batch: deliveries are merged into the clean-bar table (latest
    delivery per symbol and day wins, so replaying a batch changes nothing);
    then the signals of the symbols touched by the batch are recomputed from
    their full merged history (a late correction changes later signals) and
    their newest rows are upserted into the snapshot.
    """
    root = out_root or _root(spark, "latest_signal_snapshot", data_dir)
    bars = read_stream(spark, data_dir, "price_bars", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = batch_version(batch_id)
        if is_committed(spark, root, "snapshot", version):
            return
        if not is_committed(spark, root, "bars", version):
            if current_version(spark, root, "bars") is None:
                merged = mkt.clean_bars(batch)
            else:
                merged = mkt.clean_bars(read_table(spark, root, "bars").unionByName(batch))
            write_version(merged, root, "bars", version)
        clean = spark.read.parquet(f"{root}/bars/v={version}")
        touched = batch.select("symbol").distinct()
        feats = mkt.market_features(clean.join(touched, "symbol", "left_semi"))
        upsert(mkt.latest_rows(feats), root, "snapshot", ["symbol"], batch_id)

    run_available(bars, f"{root}/_checkpoint", handle, output_mode="append")
    return read_table(spark, root, "snapshot").select(*mkt.FEATURE_COLUMNS)
