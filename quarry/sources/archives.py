"""Monthly zip archives of daily CSV files, unpacked on the executors.

An archive reaches one task as bytes.  Its files are read one after the other,
and only the readings of the wanted zone leave the task.  What cannot be read
comes out of the same pass as a row with a reason, so nothing is lost in silence.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import lenient_double, lenient_long

# Header names of the daily load files with the columns they fill; the first three must be there.
CSV_COLUMNS = {"Time Stamp": "time_stamp", "Name": "zone_name", "Load": "load_mw",
               "Time Zone": "time_zone", "PTID": "ptid"}
REQUIRED = ("Time Stamp", "Name", "Load")
UNPACKED = ["archive", "file_name", "reason", *CSV_COLUMNS.values()]


def _file_rows(lines, zone: str | None) -> list[list]:
    """Values of CSV_COLUMNS of every record of the zone; a missing required column raises ValueError."""
    import csv

    reader = csv.reader(lines)
    header = next(reader, [])
    missing = [name for name in REQUIRED if name not in header]
    if missing:
        raise ValueError("no column " + ", ".join(missing))
    at = [header.index(name) if name in header else None for name in CSV_COLUMNS]
    rows = ([record[k] if k is not None and k < len(record) else None for k in at] for record in reader if record)
    return [row for row in rows if zone is None or row[1] == zone]


def _archive_rows(archive: str, content: bytes | None, zone: str | None):
    """UNPACKED values of one archive, a list for each of its files."""
    import csv
    import io
    import struct
    import zipfile
    import zlib

    damage = (zipfile.BadZipFile, zlib.error, struct.error, csv.Error, OSError, EOFError, ValueError,
              RuntimeError, NotImplementedError)
    nothing = [None] * len(CSV_COLUMNS)
    try:
        packed = zipfile.ZipFile(io.BytesIO(content or b""))
    except damage as error:
        yield [[archive, None, f"not a readable zip file: {error}", *nothing]]
        return
    for member in packed.infolist():
        if member.is_dir():
            continue
        try:
            with packed.open(member) as raw:
                rows = _file_rows(io.TextIOWrapper(raw, "utf-8-sig", newline=""), zone)
            yield [[archive, member.filename, None, *row] for row in rows]
        except damage as error:
            yield [[archive, member.filename, f"{error}", *nothing]]


def _unpack(zone: str | None, batches):
    import pyarrow as pa

    schema = pa.schema([(name, pa.string()) for name in UNPACKED])
    for batch in batches:
        for archive, content in zip(batch.column("archive"), batch.column("content")):
            for rows in _archive_rows(archive.as_py(), content.as_py(), zone):
                if rows:
                    yield pa.record_batch([pa.array(column, pa.string()) for column in zip(*rows)], schema=schema)


def unpack_archives(archives: DataFrame, zone: str | None = None) -> DataFrame:
    """Readings in the CSV files of ``archives`` (archive, content), of one zone or of all.

    Returns archive, file_name, reason, time_stamp, zone_name, load_mw, time_zone and ptid.  Columns
    are found by their header; time_zone and ptid are null where a file lacks them, and a load is
    null unless it is a finite number.  A row with a ``reason`` stands for an archive (without
    file_name) or a file that could not be read and gave no readings.
    """
    text = archives.select("archive", "content").mapInArrow(
        partial(_unpack, zone), ", ".join(f"{name} string" for name in UNPACKED))
    load = lenient_double("load_mw")
    return (text.withColumn("load_mw", F.when(F.abs(load) < float("inf"), load))
            .withColumn("ptid", lenient_long("ptid")))


def rejected(unpacked: DataFrame) -> DataFrame:
    """Archives and files that gave no readings, with the reason."""
    return unpacked.where("reason is not null").select("archive", "file_name", "reason")


def read_zipped_csv(spark: SparkSession, path: str, zone: str | None = None) -> DataFrame:
    """``unpack_archives`` over the zip files in a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return unpack_archives(files.select(F.element_at(F.split("path", "/"), -1).alias("archive"), "content"), zone)


def archive_month() -> Column:
    """'YYYYMM' that an archive's name starts with; null for other names."""
    return F.nullif(F.regexp_extract("archive", r"^[0-9]{4}(0[1-9]|1[0-2])", 0), F.lit(""))


def month_range(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Inclusive spine of 'YYYYMM' months from start to end ('YYYY-MM'); empty when start > end."""
    s = F.to_date(F.lit(f"{start}-01"))
    e = F.to_date(F.lit(f"{end}-01"))
    months = F.when(s <= e, F.sequence(s, e, F.expr("interval 1 month"))).otherwise(F.array())
    return spark.range(1).select(F.explode(months).alias("month")).select(
        F.date_format("month", "yyyyMM").alias("yyyymm"))
