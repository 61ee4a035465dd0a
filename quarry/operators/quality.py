"""Declarative data checks that report violations instead of only failing.

A rule is (table, column, check[, parent table, parent column]).  run_checks
computes all rules of a table in as few passes as possible: one aggregate for
every not-null rule of the table, one grouped count per unique rule and one
anti join of the counted values per relationship rule, then unions the results.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources import write_full_refresh

# Declared checks of the electricity models: (table, column, check).
ELECTRICITY_RULES = [
    ("bills_staged", "bill_id", "not_null"),
    ("bills_staged", "bill_id", "unique"),
    ("bills_staged", "development_name", "not_null"),
    ("bills_staged", "revenue_month", "not_null"),
    ("bills_staged", "consumption_kwh", "not_null"),
    ("monthly_load", "revenue_month", "not_null"),
    ("monthly_load", "revenue_month", "unique"),
    ("monthly_load", "avg_load_mw", "not_null"),
    ("development_monthly", "development_name", "not_null"),
    ("development_monthly", "revenue_month", "not_null"),
    ("development_monthly", "consumption_kwh", "not_null"),
    ("borough_monthly", "borough", "not_null"),
    ("borough_monthly", "revenue_month", "not_null"),
    ("citywide_monthly", "revenue_month", "not_null"),
    ("citywide_monthly", "revenue_month", "unique"),
    ("development_panel", "development_name", "not_null"),
    ("development_panel", "revenue_month", "not_null"),
    ("development_panel", "consumption_kwh", "not_null"),
    ("borough_yoy", "borough", "not_null"),
    ("borough_yoy", "revenue_month", "not_null"),
    ("citywide_vs_grid", "revenue_month", "not_null"),
    ("citywide_vs_grid", "revenue_month", "unique"),
]


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def duplicate_values(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` occurring more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def orphan_rows(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` has no parent row with ``field`` equal to it."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return (child.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def orphan_count(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """How many ``orphan_rows`` there are; rows are counted by value first, so only values are shuffled."""
    values = child.groupBy(col).agg(F.count("*").alias("_rows"))
    return orphan_rows(values, col, parent, field).agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("failures"))


def _result(table: str, column: str, check: str, failures) -> DataFrame:
    return failures.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"), F.col("failures").cast("bigint").alias("failures"),
        (F.col("failures") == 0).alias("passed"))


def _null_results(table: str, columns: list[str], df: DataFrame) -> DataFrame:
    """The results of all not-null rules of a table, from one aggregate."""
    return df.agg(F.array(*[F.struct(F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("failures"))
                            for c in columns]).alias("r")).select(F.inline("r")).select(
        F.lit(table).alias("table_name"), "column_name", F.lit("not_null").alias("check_name"),
        F.col("failures").cast("bigint").alias("failures"), (F.col("failures") == 0).alias("passed"))


def run_checks(tables: dict[str, DataFrame], rules: list[tuple]) -> DataFrame:
    """Evaluate ``rules`` over ``tables``: one row per rule with its failure count."""
    parts = []
    not_null: dict[str, list[str]] = {}
    for rule in rules:
        if rule[2] == "not_null":
            not_null.setdefault(rule[0], []).append(rule[1])
    for table, columns in not_null.items():
        parts.append(_null_results(table, columns, tables[table]))
    for rule in rules:
        table, column, check = rule[0], rule[1], rule[2]
        if check == "not_null":
            continue
        if check == "unique":
            failures = duplicate_values(tables[table], column).agg(F.count(F.lit(1)).alias("failures"))
        elif check == "relationships":
            failures = orphan_count(tables[table], column, tables[rule[3]], rule[4])
        else:
            raise ValueError(f"unknown check {check!r}")
        parts.append(_result(table, column, check, failures))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Declared checks of the library models: (table, column, check[, parent, field]).
# Staging tables are named stg_<entity>; joined views and marts by their own names.
LIBRARY_RULES = [
    ("stg_playlists", "playlist_id", "unique"),
    ("stg_playlists", "playlist_id", "not_null"),
    ("stg_playlists", "playlist_name", "not_null"),
    ("stg_playlist_tracks", "playlist_track_id", "unique"),
    ("stg_playlist_tracks", "playlist_track_id", "not_null"),
    ("stg_playlist_tracks", "playlist_id", "not_null"),
    ("stg_playlist_tracks", "playlist_id", "relationships", "stg_playlists", "playlist_id"),
    ("stg_playlist_tracks", "track_id", "not_null"),
    ("stg_playlist_tracks", "track_id", "relationships", "stg_tracks", "track_id"),
    ("stg_tracks", "track_id", "unique"),
    ("stg_tracks", "track_id", "not_null"),
    ("stg_tracks", "track_name", "not_null"),
    ("stg_tracks", "album_id", "relationships", "stg_albums", "album_id"),
    ("stg_artists", "artist_id", "unique"),
    ("stg_artists", "artist_id", "not_null"),
    ("stg_artists", "artist_name", "not_null"),
    ("stg_albums", "album_id", "unique"),
    ("stg_albums", "album_id", "not_null"),
    ("stg_albums", "album_name", "not_null"),
    ("stg_saved_tracks", "saved_track_id", "unique"),
    ("stg_saved_tracks", "saved_track_id", "not_null"),
    ("stg_saved_tracks", "track_id", "not_null"),
    ("stg_saved_tracks", "track_id", "relationships", "stg_tracks", "track_id"),
    ("stg_recently_played", "recently_played_id", "unique"),
    ("stg_recently_played", "recently_played_id", "not_null"),
    ("stg_recently_played", "track_id", "not_null"),
    ("stg_recently_played", "track_id", "relationships", "stg_tracks", "track_id"),
    ("track_artist_album", "track_id", "not_null"),
    ("track_artist_album", "track_id", "relationships", "stg_tracks", "track_id"),
    ("track_artist_album", "artist_id", "not_null"),
    ("track_artist_album", "artist_id", "relationships", "stg_artists", "artist_id"),
    ("playlist_tracks_enriched", "playlist_track_id", "unique"),
    ("playlist_tracks_enriched", "playlist_track_id", "not_null"),
    ("playlist_tracks_enriched", "playlist_id", "not_null"),
    ("playlist_tracks_enriched", "playlist_id", "relationships", "stg_playlists", "playlist_id"),
    ("library_summary", "playlist_count", "not_null"),
    ("library_summary", "unique_track_count", "not_null"),
    ("artist_concentration", "artist_id", "unique"),
    ("artist_concentration", "artist_id", "not_null"),
    ("artist_concentration", "artist_id", "relationships", "stg_artists", "artist_id"),
    ("artist_concentration", "track_count", "not_null"),
    ("playlist_similarity", "playlist_id_a", "not_null"),
    ("playlist_similarity", "playlist_id_a", "relationships", "stg_playlists", "playlist_id"),
    ("playlist_similarity", "playlist_id_b", "not_null"),
    ("playlist_similarity", "playlist_id_b", "relationships", "stg_playlists", "playlist_id"),
    ("playlist_similarity", "jaccard_similarity", "not_null"),
    ("release_year_trends", "release_year", "unique"),
    ("release_year_trends", "release_year", "not_null"),
    ("release_year_trends", "track_count", "not_null"),
    ("playlist_profile", "playlist_id", "unique"),
    ("playlist_profile", "playlist_id", "not_null"),
    ("playlist_profile", "playlist_id", "relationships", "stg_playlists", "playlist_id"),
    ("playlist_profile", "track_count", "not_null"),
    ("playlist_profile", "artist_diversity_ratio", "not_null"),
]


def report_build(checks: DataFrame, out_root: str, warn_only: bool) -> bool:
    """Publish how a build's checks went in the table ``build_report``; return whether its marts may be written.

    Failed checks are logged: as an error if they stop the build, else as a warning.
    """
    failed = [f"{r.table_name}.{r.column_name} {r.check_name}" for r in checks.where("not passed").collect()]
    status = "passed" if not failed else "warned" if warn_only else "failed"
    report = checks.sparkSession.createDataFrame([(status, len(failed), failed)],
                                                 "status string, failed_checks int, failures array<string>")
    write_full_refresh(report, out_root, "build_report")
    if failed:
        log = logging.getLogger(__name__)
        (log.warning if warn_only else log.error)("%d checks failed%s: %s", len(failed),
                                                  "" if warn_only else "; marts left unchanged", ", ".join(failed))
    return not failed or warn_only
