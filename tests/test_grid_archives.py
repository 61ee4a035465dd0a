"""Landed zip archives: readings, rejects and the monthly report against Python's own zip and CSV readers."""

from __future__ import annotations

import collections
import csv
import io
import os
import zipfile

import pytest

from quarry.plans import electricity
from quarry.sources import read_table

ZONE = "N.Y.C."


def packed(files: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in files.items():
            archive.writestr(name, text)
    return out.getvalue()


def write_archives(spark, folder: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, "archive string, content binary").write.parquet(f"{folder}/grid_archives.parquet")


@pytest.fixture
def damaged(spark, scratch):
    """Archives made up for the test: columns in other orders, files cut short, months without readings."""
    good = packed({"a.csv": '"Load","Name","Extra","Time Stamp"\r\n"10.5","N.Y.C.","x","01/01/2024 00:00:00"\r\n'
                            '"","N.Y.C.","x","01/01/2024 01:00:00"\r\n"7","n.y.c.","x","01/01/2024 02:00:00"\r\n',
                   "b.csv": "Time Stamp,Name,PTID\n01/02/2024 00:00:00,N.Y.C.,1\n",
                   "c.csv": "Time Stamp,Time Zone,Name,PTID,Load\n01/03/2024 00:00:00,EST,N.Y.C.,1,inf\n"
                            "\n01/03/2024 00:00:00,EST,N.Y.C.,1,20\n01/03/2024 00:00:00,EST,N.Y.C.,1,20\n"})
    broken = bytearray(packed({"d.csv": "Time Stamp,Name,Load\n" + "02/01/2024 00:00:00,N.Y.C.,5\n" * 50,
                               "e.csv": "Time Stamp,Name,Load\n02/02/2024 00:00:00,N.Y.C.,9\n"}))
    broken[45:60] = bytes(15)
    write_archives(spark, scratch, [("20240101pal_csv.zip", good), ("20240101pal_csv.zip", good),
                                    ("20240201pal_csv.zip", bytes(broken)), ("20240301pal_csv.zip", good[:200]),
                                    ("20240401pal_csv.zip", packed({})), ("latest.zip", good)])
    return scratch


def test_readings_of_damaged_archives(spark, damaged):
    got = electricity.grid_archive_readings(spark, damaged, out_root=f"{damaged}/out")
    assert got.columns == ["archive", "file_name", "time_stamp", "zone_name", "load_mw"]
    count = collections.Counter((r.archive[:8], r.file_name, r.load_mw) for r in got.collect())
    each = {("a.csv", 10.5): 1, ("a.csv", None): 1, ("c.csv", None): 1, ("c.csv", 20.0): 2}
    assert count == {**{("20240101", *k): 2 * n for k, n in each.items()}, **{("latest.z", *k): n for k, n in each.items()},
                     ("20240201", "e.csv", 9.0): 1}
    rejected = read_table(spark, f"{damaged}/out", "rejected_archives").collect()
    assert sorted((r.archive[:8], r.file_name or "") for r in rejected) == [
        ("20240101", "b.csv"), ("20240101", "b.csv"), ("20240201", "d.csv"), ("20240301", ""), ("latest.z", "b.csv")]
    assert all(r.reason for r in rejected)


def test_every_month_asked_for_is_reported(spark, damaged):
    got = electricity.grid_archive_load(spark, damaged, start="2023-12", end="2024-04", out_root=f"{damaged}/out")
    mean = (10.5 + 20 + 20) / 3
    assert sorted(map(tuple, got.collect())) == [
        ("2023-12", 0, 0, 0, None, None), ("2024-01", 2, 2, 10, pytest.approx(mean), 20.0),
        ("2024-02", 1, 1, 1, 9.0, 9.0), ("2024-03", 1, 1, 0, None, None), ("2024-04", 1, 0, 0, None, None)]
    assert sorted(r.year_month for r in read_table(spark, f"{damaged}/out", "monthly_load").collect()) == \
        ["2024-01", "2024-02"]
    assert read_table(spark, f"{damaged}/out", "rejected_archives").count() == 4
    assert electricity.grid_archive_load(spark, damaged, start="2024-05", end="2024-04").count() == 0


def _as_text(counts):
    """Readings as text, so that missing loads (NaN) are equal."""
    return collections.Counter(tuple(map(str, key)) for key in counts.elements())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_readings_match_plain_python(spark, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    want = collections.Counter()
    for row in spark.read.parquet(f"{folder}/grid_archives.parquet").collect():
        if not zipfile.is_zipfile(io.BytesIO(row.content)):
            continue
        with zipfile.ZipFile(io.BytesIO(row.content)) as archive:
            for name in archive.namelist():
                for record in csv.DictReader(io.StringIO(archive.read(name).decode())):
                    if record["Name"] == ZONE and "Load" in record:
                        want[row.archive, name, record["Time Stamp"], ZONE, float(record["Load"] or "nan")] += 1
    got = collections.Counter()
    for r in electricity.grid_archive_readings(spark, folder, out_root=scratch).collect():
        got[tuple(r[:4]) + (float("nan") if r.load_mw is None else r.load_mw,)] += 1
    assert sum(want.values()) > 1000
    assert _as_text(got) == _as_text(want)
