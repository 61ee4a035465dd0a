"""Running figures over ranges, and the library jobs that rest on them."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators import library as ops
from quarry.operators.ordered import in_ranges, ranked, running
from quarry.plans import electricity, library
from quarry.sources import read_table


@pytest.mark.parametrize("ranges", [1, 4, 40])
def test_running_figures_cross_ranges(spark, ranges):
    rng = random.Random(1)
    data = [(rng.choice(["a", "b", None, "hot", "hot", "hot"]), i, rng.choice([None, rng.randint(-5, 9)])) for i in range(300)]
    rows = in_ranges(spark.createDataFrame(data, "k string, i int, v int"), "k", "i", ranges=ranges)
    out = running(rows, ["k"], ["i"], "total", F.col("v"))
    out = running(out, ["k"], ["i"], "high", F.col("v"), "max", before=True)
    out = ranked(running(out, ["k"], ["i"], "growth", 1 + F.col("v") / 100, "product"), ["k"], ["i"])
    groups = collections.defaultdict(list)
    for r in sorted(out.collect(), key=lambda r: r.i):
        before = [v for v in groups[r.k] if v is not None]
        groups[r.k].append(r.v)
        upto = [v for v in groups[r.k] if v is not None]
        assert (r.total or 0) == sum(upto) and r.high == max(before, default=None)
        if upto:
            growth = 1.0
            for v in upto:
                growth *= 1 + v / 100
            assert r.growth == pytest.approx(growth)
        assert (r.rank, r.size) == (len(groups[r.k]), sum(k == r.k for k, *_ in data))


@pytest.mark.parametrize("ranges", [1, 7, 60])
def test_sessions_by_brute_force(spark, ranges):
    rng = random.Random(4)
    start, plays = dt.datetime(2025, 3, 1), [("t", None), (None, dt.datetime(2025, 2, 1))]
    for _ in range(250):
        start += dt.timedelta(minutes=rng.choice([0, 3, 4, 30, 30, 31, 500]))
        plays += [(rng.choice("abc"), start)] * rng.choice([1, 1, 2])
    sessions = []
    for track, at in sorted({p for p in plays if p[1]}, key=lambda p: p[1]):
        if not sessions or at - sessions[-1][-1][1] > dt.timedelta(minutes=30):
            sessions.append([])
        sessions[-1].append((track, at))
    want = [(s[0][1], s[-1][1], len(s), len({t for t, _ in s if t})) for s in sessions]
    rng.shuffle(plays)
    got = ops.listening_sessions(spark.createDataFrame(plays, "track_id string, played_at timestamp_ntz"), ranges=ranges)
    assert sorted(map(tuple, got.collect())) == want


def test_sessions_hold_every_play_of_the_history(spark, data_root):
    folder = os.path.join(data_root, "odd")
    plays = {(r.track_id, r.played_at) for r in library.recently_played_staged(spark, folder).collect() if r.played_at}
    sessions = sorted(library.listening_sessions(spark, folder).collect())
    assert sum(s.play_count for s in sessions) == len(plays)
    assert all(a.session_end + dt.timedelta(minutes=30) < b.session_start for a, b in zip(sessions, sessions[1:]))


def test_track_suggestions_by_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    held = collections.defaultdict(set)
    for r in ops.memberships(library.playlist_tracks_enriched(spark, folder)).collect():
        held[r.playlist_id].add(r.track_id)
    scores = collections.defaultdict(lambda: collections.defaultdict(list))
    for r in library.playlist_nearest_neighbours(spark, folder).collect():
        for track in held[r.neighbour_id] - held[r.playlist_id]:
            scores[r.playlist_id][track].append(r.jaccard_similarity)
    want = set()
    for playlist, tracks in scores.items():
        best = sorted((-round(sum(s), 4), -len(s), track) for track, s in tracks.items())[:10]
        want |= {(playlist, rank, track, -score, -n) for rank, (score, n, track) in enumerate(best, 1)}
    got = library.playlist_track_suggestions(spark, folder).collect()
    assert {(r.playlist_id, r.rank, r.track_id, r.score, r.supporter_count) for r in got} == want and len(got) == len(want)


def test_profile_is_typed_and_kept_raw(spark, scratch):
    bodies = [{"id": "me", "display_name": "", "country": "DE ", "product": "free", "followers": {"total": 12},
               "images": [{"url": "u1", "height": 1}, {"url": "u2"}], "extra": [1]},
              {"id": "me", "display_name": None, "followers": None, "images": []}, {}]
    pages = [(i, json.dumps(body)) for i, body in enumerate(bodies)]
    spark.createDataFrame(pages, "page_no long, body string").write.parquet(f"{scratch}/profile_pages.parquet")
    got = library.library_profile_page(spark, scratch, f"{scratch}/raw").collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("me", "", "DE ", "free", 12, "u1"), ("me", None, None, None, None, None), (None,) * 6], key=str)
    raw = read_table(spark, f"{scratch}/raw", "profile").collect()
    assert sorted((r.id or "", r.data) for r in raw) == sorted((b.get("id", ""), json.dumps(b)) for b in bodies)
    assert len({r.loaded_at for r in raw}) == 1


def test_month_gaps_and_billed_months_fill_each_history(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    billed = collections.defaultdict(set)
    for r in electricity.development_monthly(spark, folder).collect():
        billed[r.development_name].add(r.revenue_month.year * 12 + r.revenue_month.month)
    missing = collections.defaultdict(set)
    for r in electricity.panel_month_gaps(spark, folder).collect():
        run = range(r.gap_start.year * 12 + r.gap_start.month, r.gap_end.year * 12 + r.gap_end.month + 1)
        assert len(run) == r.missing_months >= 1 and run[0] - 1 in billed[r.development_name]
        assert run[-1] + 1 in billed[r.development_name]
        missing[r.development_name] |= set(run)
    assert missing
    for name, months in billed.items():
        assert not months & missing[name] and months | missing[name] == set(range(min(months), max(months) + 1))
