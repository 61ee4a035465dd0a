"""Music-library jobs over a folder of landed feeds.

Landed feeds: playlist_pages, playlist_entries, saved_entries, play_entries and
artist_profiles.  ``library_tables`` builds every staged table, joined view and
mart as one lazy plan; the query functions pick from it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import library as ops
from quarry.operators import quality
from quarry.session import cut_lineage, work_path
from quarry.sources import read_landed, read_table, row_counts, write_full_refresh

FEEDS = ["playlist_pages", "playlist_entries", "saved_entries", "play_entries", "artist_profiles"]
RAW_TABLES = ["playlists", "playlist_tracks", "saved_tracks", "recently_played", "tracks", "albums", "artists"]
MARTS = ["library_summary", "artist_concentration", "playlist_similarity", "release_year_trends",
         "playlist_profile"]


def feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_landed(spark, data_dir, name) for name in FEEDS}


def raw_tables(spark: SparkSession, data_dir: str, loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    f = feeds(spark, data_dir)
    return ops.raw_library(f["playlist_pages"], f["playlist_entries"], f["saved_entries"],
                           f["play_entries"], f["artist_profiles"], loaded_at)


class Views(dict):
    """Tables by name; each one is built when it is first read."""

    def __init__(self, tables: dict[str, DataFrame], builders: dict[str, Callable[[], DataFrame]]):
        super().__init__(tables)
        self.builders = builders

    def __missing__(self, name: str) -> DataFrame:
        table = self[name] = self.builders[name]()
        return table


def mart_builders(staged: dict[str, DataFrame], taa: DataFrame, enriched: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """What builds each mart over the two joined views."""
    return {
        "library_summary": lambda: ops.library_summary(staged),
        "artist_concentration": lambda: ops.artist_concentration(taa, enriched, staged["artists"]),
        "playlist_similarity": lambda: ops.playlist_similarity(enriched, staged["playlists"]),
        "release_year_trends": lambda: ops.release_year_trends(staged["tracks"], staged["albums"]),
        "playlist_profile": lambda: ops.playlist_profile(enriched, staged["playlists"]),
    }


def staged_tables(spark: SparkSession, data_dir: str, materialise: bool = True) -> dict[str, DataFrame]:
    """Staged tables typed straight from the landed feeds.

    ``materialise`` writes the deduplicated tracks once; callers that read only
    one staged table pass False and skip that write.
    """
    f = feeds(spark, data_dir)
    return ops.stage_feeds(f["playlist_pages"], f["playlist_entries"], f["saved_entries"],
                           f["play_entries"], f["artist_profiles"], materialise)


def library_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Staged tables, the two joined views and the marts of one library, each mart built when it is read."""
    staged = staged_tables(spark, data_dir)
    taa = ops.track_artist_album(staged["tracks"], staged["albums"], staged["artists"])
    enriched = ops.playlist_tracks_enriched(staged["playlist_tracks"], staged["playlists"], taa)
    return Views({**{f"stg_{k}": v for k, v in staged.items()}, "track_artist_album": taa,
                  "playlist_tracks_enriched": enriched, "_staged": staged}, mart_builders(staged, taa, enriched))


def _staged(spark, data_dir, name):
    return staged_tables(spark, data_dir, materialise=False)[name]


def tracks_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "tracks").select(*ops.TRACK_COLUMNS)


def albums_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "albums")


def artists_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "artists")


def playlists_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "playlists")


def playlist_tracks_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "playlist_tracks")


def saved_tracks_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "saved_tracks")


def recently_played_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return _staged(spark, data_dir, "recently_played")


def track_artist_album(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_tables(spark, data_dir)["track_artist_album"]


def playlist_tracks_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_tables(spark, data_dir)["playlist_tracks_enriched"]


def library_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_tables(spark, data_dir)["library_summary"]


def artist_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_tables(spark, data_dir)["artist_concentration"]


def playlist_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_tables(spark, data_dir)["playlist_similarity"]


def release_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_tables(spark, data_dir)["release_year_trends"]


def playlist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return library_tables(spark, data_dir)["playlist_profile"]


def similarity_matrix(spark: SparkSession, data_dir: str, selection: list[str] | None = None) -> DataFrame:
    """Matrix over ``selection`` (default: every non-empty playlist, as the dashboard shows)."""
    t = library_tables(spark, data_dir)
    return ops.similarity_matrix(t["playlist_tracks_enriched"], t["playlist_profile"], t["stg_playlists"], selection)


def top_artists(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    return ops.top_artists(artist_concentration(spark, data_dir), k)


def playlist_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.playlist_rankings(playlist_profile(spark, data_dir))


def singleton_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    st = staged_tables(spark, data_dir)
    return ops.singleton_albums(st["tracks"], st["albums"], st["artists"])


def playlist_nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    t = library_tables(spark, data_dir)
    return ops.nearest_neighbours(t["playlist_similarity"], t["stg_playlists"], k)


def playlist_track_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Tracks that each playlist's most similar playlists hold and it does not."""
    tables = library_tables(spark, data_dir)
    neighbours = ops.nearest_neighbours(tables["playlist_similarity"], tables["stg_playlists"])
    members = cut_lineage(ops.memberships(tables["playlist_tracks_enriched"]))
    return ops.track_suggestions(neighbours, members, tables["stg_tracks"], k)


def listening_sessions(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    """The play history as sessions, split wherever nothing was played for longer than a pause."""
    return ops.listening_sessions(recently_played_staged(spark, data_dir), pause_minutes)


def library_profile_page(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         loaded_at: dt.datetime | None = None) -> DataFrame:
    """The library owner's typed profile; its landed object is written to the raw table ``profile``."""
    pages = read_landed(spark, data_dir, "profile_pages")
    write_full_refresh(ops.raw_profile(pages, loaded_at), out_root or work_path(spark, "library", "raw"), "profile")
    return ops.typed_profile(pages)


def membership_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_values(playlist_tracks_staged(spark, data_dir), "playlist_track_id")


def orphan_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = read_landed(spark, data_dir, "artist_profiles")
    return ops.orphan_artist_credits(track_artist_album(spark, data_dir), profiles).select(
        "artist_id", "artist_name", "credit_count", "track_count")


def dropped_feed_items(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Feed items that the load cannot use, written as a table beside the raw ones."""
    out_root = out_root or work_path(spark, "library", "raw")
    f = feeds(spark, data_dir)
    out = ops.dropped_items(ops.playlist_items(f["playlist_entries"]), ops.saved_items(f["saved_entries"]),
                            ops.play_items(f["play_entries"]))
    write_full_refresh(out, out_root, "dropped_feed_items")
    return read_table(spark, out_root, "dropped_feed_items")


def library_raw_load(spark: SparkSession, data_dir: str, out_root: str | None = None,
                     loaded_at: dt.datetime | None = None) -> DataFrame:
    """Write the seven raw tables (full refresh) and the quarantine; report row counts."""
    out_root = out_root or work_path(spark, "library", "raw")
    raw = raw_tables(spark, data_dir, loaded_at)
    for name in RAW_TABLES:
        write_full_refresh(raw[name], out_root, name)
    dropped_feed_items(spark, data_dir, out_root)
    written = {name: read_table(spark, out_root, name) for name in RAW_TABLES}
    return row_counts(written)


def library_checks_for(staged: dict[str, DataFrame], views: dict[str, DataFrame]) -> DataFrame:
    tables = {f"stg_{k}": v for k, v in staged.items()}
    tables.update(views)
    return quality.run_checks(tables, quality.LIBRARY_RULES)


def materialised(staged: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Staged tables and joined views written once to the checkpoint folder.

    The declared checks read every staged table and view several times (54
    rules) and the marts read them again; materialising them cuts all of that
    back to one pass over the feeds.
    """
    staged = {k: cut_lineage(v) for k, v in staged.items()}
    taa = cut_lineage(ops.track_artist_album(staged["tracks"], staged["albums"], staged["artists"]))
    enriched = cut_lineage(ops.playlist_tracks_enriched(staged["playlist_tracks"], staged["playlists"], taa))
    marts = {name: build() for name, build in mart_builders(staged, taa, enriched).items()}
    return staged, {"track_artist_album": taa, "playlist_tracks_enriched": enriched, **marts}


def library_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    staged, views = materialised(staged_tables(spark, data_dir))
    return library_checks_for(staged, views)


def library_marts_build(spark: SparkSession, data_dir: str, out_root: str | None = None,
                        warn_only: bool = False) -> DataFrame:
    """Raw tables -> staging -> joined views -> five marts, written only when checks pass.

    Returns (table_name, row_count) of the five marts as built; they are written
    (replacing earlier versions) only when every declared check passes, or in
    warn mode.  A failed run is logged as an error and stands in the table
    ``build_report``.  Staging reads the raw tables written by the load step.
    """
    out_root = out_root or work_path(spark, "library")
    raw_root = f"{out_root}/raw"
    library_raw_load(spark, data_dir, raw_root)
    raw = {name: read_table(spark, raw_root, name) for name in RAW_TABLES}
    staged, views = materialised(ops.stage_library(raw))
    if quality.report_build(cut_lineage(library_checks_for(staged, views)), out_root, warn_only):
        for name in MARTS:
            write_full_refresh(views[name], f"{out_root}/marts", name)
    return row_counts({name: views[name] for name in MARTS})


def approx_playlist_similarity(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Highly overlapping playlist pairs found with MinHash LSH (no quadratic pair blow-up)."""
    from quarry.operators.sketches import approx_similar_pairs
    members = ops.memberships(playlist_tracks_enriched(spark, data_dir))
    return approx_similar_pairs(members, "playlist_id", "track_id", threshold)


def approx_artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated playlists and tracks per primary artist (HyperLogLog sketches)."""
    from quarry.operators.sketches import approx_reach
    t = library_tables(spark, data_dir)
    return approx_reach(t["track_artist_album"], t["playlist_tracks_enriched"], t["artist_concentration"])
