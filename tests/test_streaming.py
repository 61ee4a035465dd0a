"""Incremental jobs end equal to their batch queries, across batches and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from quarry.operators import electricity as elec
from quarry.plans import electricity, library, market
from quarry.streaming import jobs
from tests.compare import _norm


def _land_in_parts(src_dir, dst_dir, name, order, parts):
    """Write table ``name`` as ``parts`` files in ``order`` (a folder the stream watches)."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by([(c, "ascending") for c in order])
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    files = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        files.append((path, table.slice(k * step, step)))
    return files


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(v))
            else:
                assert u == v


def test_bill_stream_equals_batch_rollup_across_restarts(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    land = os.path.join(scratch, "landed")
    files = _land_in_parts(src, land, "bill_pages", ["fetched_at"], 4)
    out = os.path.join(scratch, "out")
    for path, part in files[:2]:
        pq.write_table(part, path)
    jobs.bill_stream_monthly(spark, land, out, max_files=1)
    for path, part in files[2:]:
        pq.write_table(part, path)
    got = jobs.bill_stream_monthly(spark, land, out, max_files=1)
    want = electricity.development_monthly(spark, src)
    _same(_rows(got, want.columns), _rows(want))
    again = jobs.bill_stream_monthly(spark, land, out, max_files=1)
    _same(_rows(again, want.columns), _rows(want))


def test_grid_stream_equals_batch(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    land = os.path.join(scratch, "landed")
    for path, part in _land_in_parts(src, land, "grid_readings", ["file_name", "time_stamp"], 3):
        pq.write_table(part, path)
    got = jobs.grid_stream_monthly_load(spark, land, os.path.join(scratch, "out"), max_files=1)
    want = electricity.grid_monthly_load(spark, src)
    _same(_rows(got, want.columns), _rows(want))


def test_play_history_merge_keeps_each_play_once(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    land = os.path.join(scratch, "landed")
    files = _land_in_parts(src, land, "play_entries", ["page_no", "pos"], 3)
    out = os.path.join(scratch, "out")
    pq.write_table(files[0][1], files[0][0])
    jobs.play_history_merge(spark, land, out, max_files=1)
    for path, part in files[1:]:
        pq.write_table(part, path)
    got = jobs.play_history_merge(spark, land, out, max_files=1)
    want = library.recently_played_staged(spark, src).distinct()
    assert _rows(got, want.columns) == _rows(want)


def test_latest_signal_snapshot_sees_late_corrections(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    land = os.path.join(scratch, "landed")
    for path, part in _land_in_parts(src, land, "price_bars", ["ingested_at"], 3):
        pq.write_table(part, path)
    got = jobs.latest_signal_snapshot(spark, land, os.path.join(scratch, "out"), max_files=1)
    feats = market.market_signal_features(spark, src)
    from quarry.operators.market import latest_rows
    want = latest_rows(feats)
    _same(_rows(got, want.columns), _rows(want))


def test_stream_staging_matches_batch_staging(spark, data_root):
    # The stream stages bills without extract positions; every other column is the batch one.
    src = os.path.join(data_root, "sf0.001")
    pages = spark.read.parquet(os.path.join(src, "bill_pages.parquet"))
    raw = pages.selectExpr("'' as id", "record as data", "timestamp'2026-01-10 00:00:00' as loaded_at")
    cols = [c for c in elec.STAGED_BILL_COLUMNS if c not in ("bill_id", "loaded_at")]
    assert _rows(elec.stage_bills(raw), cols) == _rows(electricity.bills_staged(spark, src), cols)
