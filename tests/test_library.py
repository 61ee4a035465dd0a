"""Library staging paths agree, and marts keep their laws on the given tables."""

from __future__ import annotations

import os

import pytest

from quarry.operators import library as ops
from quarry.plans import library
from quarry.sources import read_table
from tests.compare import _norm


def _rows(df):
    return sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staging_from_raw_envelopes_equals_direct_staging(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    via_raw = ops.stage_library(library.raw_tables(spark, d))
    direct = library.staged_tables(spark, d)
    for name in library.RAW_TABLES:
        assert via_raw[name].columns == direct[name].columns, name
        assert _rows(via_raw[name]) == _rows(direct[name]), name


def test_similarity_laws(spark, data_root):
    d = os.path.join(data_root, "odd")
    sim = library.playlist_similarity(spark, d).collect()
    assert sim and all(r["playlist_id_a"] < r["playlist_id_b"] for r in sim)
    assert all(0 < r["jaccard_similarity"] <= 1 for r in sim)
    matrix = {(r["row_id"], r["col_id"]): r["jaccard"] for r in library.similarity_matrix(spark, d).collect()}
    assert all(matrix[(b, a)] == v for (a, b), v in matrix.items())
    assert all(v is None for (a, b), v in matrix.items() if a == b)
    pairs = {(r["playlist_id_a"], r["playlist_id_b"]): r["jaccard_similarity"] for r in sim}
    assert all(matrix[k] == v for k, v in pairs.items() if k in matrix)


def test_marts_build_gates_writes_on_checks(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.001")
    counts = {r["table_name"]: r["row_count"] for r in library.library_marts_build(spark, d, scratch).collect()}
    assert counts["library_summary"] == 1
    checks = {(r["table_name"], r["column_name"], r["check_name"]): r["passed"]
              for r in library.library_checks(spark, d).collect()}
    assert len(checks) == 54
    written = os.path.exists(os.path.join(scratch, "marts", "library_summary"))
    assert written == all(checks.values())
    assert read_table(spark, scratch, "build_report").first().status == ("passed" if written else "failed")
    library.library_marts_build(spark, d, scratch, warn_only=True)
    assert os.path.exists(os.path.join(scratch, "marts", "playlist_profile"))


def test_marts_are_built_only_when_read(spark, data_root, monkeypatch):
    from quarry.plans import library as plans

    def refuse(*_):
        raise AssertionError("similarity was built")

    monkeypatch.setattr(plans.ops, "playlist_similarity", refuse)
    assert plans.release_year_trends(spark, f"{data_root}/sf0.001").count() > 0
    summary = plans.library_summary(spark, f"{data_root}/sf0.001").first()
    staged = plans.staged_tables(spark, f"{data_root}/sf0.001")
    assert summary.playlist_count == staged["playlists"].count()
    assert summary.unique_track_count == staged["tracks"].count()
    by_album = staged["tracks"].groupBy("album_id").count()
    assert summary.singleton_album_count == by_album.where("count = 1").count()
