"""Music library: feeds -> raw envelopes -> staging -> joined views -> marts.

Feeds are paged API items as JSON text.  Items are parsed with the object
subtrees kept as text (a string field in ``from_json`` accepts a whole
subtree), so raw tables carry the API objects unchanged and staging types them
once.  Deduplication replaces "last copy wins" over Python dict insertion by an
explicit feed-order key and a grouped ``max_by``, which reduces map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import blank_to_null, half_away_round, release_year, safe_ratio
from quarry.operators.electricity import loaded_at_literal
from quarry.operators.keys import composite_key
from quarry.operators.ordered import in_ranges, ranked, running
from quarry.operators.pairs import described_pairs
from quarry.operators.stats import share_of_total

S = T.StringType()
ARTIST_REFS = T.ArrayType(T.StructType([T.StructField("id", S), T.StructField("name", S)]))

PLAYLIST_ITEM = T.StructType([
    T.StructField("added_at", S), T.StructField("added_by", S),
    T.StructField("is_local", T.BooleanType()), T.StructField("track", S)])
SAVED_ITEM = T.StructType([T.StructField("added_at", S), T.StructField("track", S)])
PLAY_ITEM = T.StructType([T.StructField("played_at", S), T.StructField("context", S),
                          T.StructField("track", S)])
TRACK_KEYS = T.StructType([T.StructField("id", S), T.StructField("album", S)])
ALBUM_KEYS = T.StructType([T.StructField("id", S)])
ARTIST_IDS = T.StructType([T.StructField("artists", ARTIST_REFS)])

TRACK = T.StructType([
    T.StructField("id", S), T.StructField("name", S), T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.BooleanType()), T.StructField("popularity", T.IntegerType()),
    T.StructField("track_number", T.IntegerType()),
    T.StructField("album", T.StructType([T.StructField("id", S)])),
    T.StructField("artists", ARTIST_REFS)])
ALBUM = T.StructType([
    T.StructField("id", S), T.StructField("name", S), T.StructField("album_type", S),
    T.StructField("release_date", S), T.StructField("release_date_precision", S),
    T.StructField("total_tracks", T.IntegerType()), T.StructField("artists", ARTIST_REFS)])
ARTIST = T.StructType([
    T.StructField("id", S), T.StructField("name", S), T.StructField("genres", T.ArrayType(S)),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("followers", T.StructType([T.StructField("total", T.LongType())]))])
PLAYLIST = T.StructType([
    T.StructField("id", S), T.StructField("name", S), T.StructField("description", S),
    T.StructField("public", T.BooleanType()), T.StructField("collaborative", T.BooleanType()),
    T.StructField("owner", T.StructType([T.StructField("id", S)])),
    T.StructField("images", T.ArrayType(T.StructType([T.StructField("url", S)])))])
MEMBERSHIP = T.StructType([
    T.StructField("playlist_id", S), T.StructField("added_at", S),
    T.StructField("added_by", T.StructType([T.StructField("id", S)])),
    T.StructField("track", T.StructType([T.StructField("id", S)]))])
SAVED = T.StructType([T.StructField("added_at", S), T.StructField("track", T.StructType([T.StructField("id", S)]))])
PLAY = T.StructType([T.StructField("played_at", S), T.StructField("track", T.StructType([T.StructField("id", S)]))])

JSON_OPTS = {"ignoreNullFields": "false"}

# Position of each feed in the library's feed order.
FEED_PLAYLIST, FEED_SAVED, FEED_PLAYED = 0, 1, 2


# --- feeds ---------------------------------------------------------------------

def playlist_items(entries: DataFrame) -> DataFrame:
    """Parsed playlist items with their source position; ``track`` stays JSON text."""
    return entries.select("playlist_id", "page_no", "pos", F.from_json("body", PLAYLIST_ITEM).alias("i")) \
        .select("playlist_id", "page_no", "pos", "i.*")


def saved_items(entries: DataFrame) -> DataFrame:
    return entries.select("page_no", "pos", F.from_json("body", SAVED_ITEM).alias("i")).select(
        "page_no", "pos", "i.*")


def play_items(entries: DataFrame) -> DataFrame:
    return entries.select("page_no", "pos", F.from_json("body", PLAY_ITEM).alias("i")).select(
        "page_no", "pos", "i.*")


def usable_playlist_items(items: DataFrame) -> DataFrame:
    """Items with a track that is not a local file."""
    return items.where(F.col("track").isNotNull() & ~F.coalesce(F.col("is_local"), F.lit(False)))


def usable_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("track").isNotNull())


def dropped_items(playlist: DataFrame, saved: DataFrame, played: DataFrame) -> DataFrame:
    """Quarantine: every feed item the load cannot use, with the reason."""
    reason_pl = (F.when(F.col("track").isNull(), F.lit("null_track"))
                 .when(F.coalesce(F.col("is_local"), F.lit(False)), F.lit("local")))
    pl = playlist.select(F.lit("playlist").alias("feed"), "playlist_id", "page_no", "pos",
                         reason_pl.alias("reason"))
    sv = saved.select(F.lit("saved").alias("feed"), F.lit(None).cast("string").alias("playlist_id"),
                      "page_no", "pos",
                      F.when(F.col("track").isNull(), F.lit("null_track")).alias("reason"))
    pd_ = played.select(F.lit("played").alias("feed"), F.lit(None).cast("string").alias("playlist_id"),
                        "page_no", "pos",
                        F.when(F.col("track").isNull(), F.lit("null_track")).alias("reason"))
    return pl.unionByName(sv).unionByName(pd_).where(F.col("reason").isNotNull())


def _ordered_tracks(playlists: DataFrame, pl_items: DataFrame, sv_items: DataFrame,
                    pd_items: DataFrame) -> DataFrame:
    """(track text, feed-order key) for every usable item of the three feeds."""
    order_of_playlist = playlists.select(
        F.from_json("body", ALBUM_KEYS)["id"].alias("playlist_id"),
        F.col("page_no").alias("_lp"), F.col("pos").alias("_lq"))
    big = F.lit(2 ** 62).cast("bigint")
    pl = (usable_playlist_items(pl_items).join(order_of_playlist, "playlist_id", "left")
          .select("track", F.struct(F.lit(FEED_PLAYLIST).alias("feed"),
                                    F.coalesce("_lp", big).alias("p0"),
                                    F.coalesce("_lq", F.lit(2 ** 30)).alias("p1"),
                                    F.col("page_no").alias("p2"), F.col("pos").alias("p3"),
                                    F.col("playlist_id").alias("p4")).alias("ord")))
    rest = [
        usable_items(items).select("track", F.struct(
            F.lit(feed).alias("feed"), F.lit(0).cast("bigint").alias("p0"), F.lit(0).alias("p1"),
            F.col("page_no").alias("p2"), F.col("pos").alias("p3"),
            F.lit("").alias("p4")).alias("ord"))
        for feed, items in ((FEED_SAVED, sv_items), (FEED_PLAYED, pd_items))]
    out = pl
    for part in rest:
        out = out.unionByName(part)
    return out.withColumn("track_id", F.from_json("track", TRACK_KEYS)["id"])


def dedupe_tracks(ordered: DataFrame) -> DataFrame:
    """One track per id: the last copy in feed order wins; keeps the first-seen key."""
    return (ordered.where(F.col("track_id").isNotNull())
            .groupBy("track_id")
            .agg(F.max_by("track", "ord").alias("track"), F.min("ord").alias("first_seen")))


def dedupe_albums(tracks: DataFrame) -> DataFrame:
    """One album per id from the deduplicated tracks, in first-seen track order, last wins."""
    with_album = tracks.select("first_seen", F.from_json("track", TRACK_KEYS)["album"].alias("album"))
    with_album = with_album.withColumn("album_id", F.from_json("album", ALBUM_KEYS)["id"])
    return (with_album.where(F.col("album_id").isNotNull())
            .groupBy("album_id").agg(F.max_by("album", "first_seen").alias("album")))


def credited_artist_ids(tracks: DataFrame) -> DataFrame:
    refs = F.from_json("track", ARTIST_IDS)["artists"]
    return (tracks.select(F.explode(refs).alias("a")).select(F.col("a.id").alias("artist_id"))
            .where(F.col("artist_id").isNotNull()).distinct())


def library_core(playlists: DataFrame, entries: DataFrame, saved: DataFrame, played: DataFrame,
                 materialise: bool = True) -> dict[str, DataFrame]:
    """Parsed feed items and the deduplicated tracks and albums they embed.

    The deduplicated tracks feed the track, album and credited-artist tables, so
    they are materialised once (reliable checkpoint) instead of being
    re-aggregated from every feed item by each consumer.
    """
    pl_items, sv_items, pd_items = playlist_items(entries), saved_items(saved), play_items(played)
    tracks = dedupe_tracks(_ordered_tracks(playlists, pl_items, sv_items, pd_items))
    if materialise:
        from quarry.session import cut_lineage
        tracks = cut_lineage(tracks)
    return {"playlist_items": pl_items, "saved_items": sv_items, "play_items": pd_items,
            "tracks": tracks, "albums": dedupe_albums(tracks), "artist_ids": credited_artist_ids(tracks)}


def raw_library(playlists: DataFrame, entries: DataFrame, saved: DataFrame, played: DataFrame,
                profiles: DataFrame, loaded_at: dt.datetime | None = None,
                core: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The seven raw envelope tables (id, data, loaded_at) of one library load."""
    ts = loaded_at_literal(loaded_at).alias("loaded_at")
    core = core or library_core(playlists, entries, saved, played)
    pl_items, sv_items, pd_items = core["playlist_items"], core["saved_items"], core["play_items"]
    tracks, albums, artist_ids = core["tracks"], core["albums"], core["artist_ids"]

    membership_data = F.to_json(F.struct(
        "playlist_id", "added_at", F.parse_json("added_by").alias("added_by"), "is_local",
        F.parse_json("track").alias("track")), JSON_OPTS)
    track_id = F.from_json("track", TRACK_KEYS)["id"]
    kept_pl = usable_playlist_items(pl_items)
    kept_sv = usable_items(sv_items)
    kept_pd = usable_items(pd_items)
    return {
        "playlists": playlists.select(F.from_json("body", ALBUM_KEYS)["id"].alias("id"),
                                      F.col("body").alias("data"), ts),
        "playlist_tracks": kept_pl.select(
            composite_key(F.col("playlist_id"), track_id, F.col("added_at")).alias("id"),
            membership_data.alias("data"), ts),
        "saved_tracks": kept_sv.select(
            track_id.alias("id"),
            F.to_json(F.struct("added_at", F.parse_json("track").alias("track")), JSON_OPTS).alias("data"), ts),
        "recently_played": kept_pd.select(
            composite_key(track_id, F.col("played_at")).alias("id"),
            F.to_json(F.struct("played_at", F.parse_json("context").alias("context"),
                               F.parse_json("track").alias("track")), JSON_OPTS).alias("data"), ts),
        "tracks": tracks.select(F.col("track_id").alias("id"), F.col("track").alias("data"), ts),
        "albums": albums.select(F.col("album_id").alias("id"), F.col("album").alias("data"), ts),
        "artists": profiles.join(artist_ids, "artist_id", "left_semi").select(
            F.col("artist_id").alias("id"), F.col("body").alias("data"), ts),
    }


def stage_feeds(playlists: DataFrame, entries: DataFrame, saved: DataFrame, played: DataFrame,
                profiles: DataFrame, materialise: bool = True) -> dict[str, DataFrame]:
    """Staged tables straight from the feeds, equal to staging the raw envelopes.

    Memberships, saved tracks and plays are typed from the parsed items without
    writing them back to JSON first; tracks, albums and artists are staged from
    the same object text the raw tables hold.
    """
    core = library_core(playlists, entries, saved, played, materialise)
    track_id = F.from_json("track", TRACK_KEYS)["id"]
    kept_pl = usable_playlist_items(core["playlist_items"])
    added_by = F.from_json("added_by", T.StructType([T.StructField("id", S)]))["id"]
    raw = raw_library(playlists, entries, saved, played, profiles, core=core)
    return {
        "playlists": stage_playlists(raw["playlists"]),
        "playlist_tracks": kept_pl.select(
            composite_key(F.col("playlist_id"), track_id, F.col("added_at")).alias("playlist_track_id"),
            "playlist_id", track_id.alias("track_id"), _zoneless(F.col("added_at")).alias("added_at"),
            added_by.alias("added_by_id")),
        "saved_tracks": usable_items(core["saved_items"]).select(
            track_id.alias("saved_track_id"), track_id.alias("track_id"),
            _zoneless(F.col("added_at")).alias("added_at")),
        "recently_played": usable_items(core["play_items"]).select(
            composite_key(track_id, F.col("played_at")).alias("recently_played_id"), track_id.alias("track_id"),
            _zoneless(F.col("played_at")).alias("played_at")),
        "tracks": stage_tracks(raw["tracks"]),
        "albums": stage_albums(raw["albums"]),
        "artists": stage_artists(raw["artists"]),
    }


# --- staging -------------------------------------------------------------------

def _zoneless(text: Column) -> Column:
    """ISO text as a zoneless timestamp, a trailing 'Z' dropped; NULL when unreadable."""
    return F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")


def stage_tracks(raw: DataFrame) -> DataFrame:
    """Typed tracks; ``artists`` (id, name in credit order) is kept for the artist join."""
    t = F.from_json("data", TRACK)
    return raw.select(t.alias("t")).select(
        F.col("t.id").alias("track_id"), F.col("t.name").alias("track_name"),
        F.col("t.album.id").alias("album_id"), F.col("t.duration_ms").alias("duration_ms"),
        F.col("t.explicit").alias("is_explicit"), F.col("t.popularity").alias("popularity"),
        F.col("t.track_number").alias("track_number"),
        F.get(F.col("t.artists"), 0)["id"].alias("primary_artist_id"),
        F.transform(F.coalesce(F.col("t.artists"), F.array().cast(ARTIST_REFS)), lambda a: a["id"]).alias("artist_ids"),
        F.col("t.artists").alias("artists"))


TRACK_COLUMNS = ["track_id", "track_name", "album_id", "duration_ms", "is_explicit", "popularity",
                 "track_number", "primary_artist_id", "artist_ids"]


def stage_albums(raw: DataFrame) -> DataFrame:
    a = F.from_json("data", ALBUM)
    return raw.select(a.alias("a")).select(
        F.col("a.id").alias("album_id"), F.col("a.name").alias("album_name"),
        F.col("a.album_type").alias("album_type"), F.col("a.release_date").alias("release_date_raw"),
        F.col("a.release_date_precision").alias("release_date_precision"),
        F.col("a.total_tracks").alias("total_tracks"),
        F.get(F.col("a.artists"), 0)["id"].alias("primary_artist_id"))


def stage_artists(raw: DataFrame) -> DataFrame:
    a = F.from_json("data", ARTIST)
    return raw.select(F.col("id").alias("artist_id"), a.alias("a")).select(
        "artist_id", F.col("a.name").alias("artist_name"), F.col("a.popularity").alias("popularity"),
        F.col("a.followers.total").alias("follower_count"),
        F.get(F.col("a.genres"), 0).alias("primary_genre"), F.col("a.genres").alias("genres"))


def stage_playlists(raw: DataFrame) -> DataFrame:
    p = F.from_json("data", PLAYLIST)
    return raw.select(p.alias("p")).select(
        F.col("p.id").alias("playlist_id"), F.col("p.name").alias("playlist_name"),
        blank_to_null(F.col("p.description")).alias("description"),
        F.col("p.public").alias("is_public"), F.col("p.collaborative").alias("is_collaborative"),
        F.col("p.owner.id").alias("owner_id"), F.get(F.col("p.images"), 0)["url"].alias("image_url"))


def stage_playlist_tracks(raw: DataFrame) -> DataFrame:
    m = F.from_json("data", MEMBERSHIP)
    return raw.select(F.col("id").alias("playlist_track_id"), m.alias("m")).select(
        "playlist_track_id", F.col("m.playlist_id").alias("playlist_id"),
        F.col("m.track.id").alias("track_id"), _zoneless(F.col("m.added_at")).alias("added_at"),
        F.col("m.added_by.id").alias("added_by_id"))


def stage_saved_tracks(raw: DataFrame) -> DataFrame:
    s = F.from_json("data", SAVED)
    return raw.select(F.col("id").alias("saved_track_id"), s.alias("s")).select(
        "saved_track_id", F.col("s.track.id").alias("track_id"),
        _zoneless(F.col("s.added_at")).alias("added_at"))


def stage_recently_played(raw: DataFrame) -> DataFrame:
    p = F.from_json("data", PLAY)
    return raw.select(F.col("id").alias("recently_played_id"), p.alias("p")).select(
        "recently_played_id", F.col("p.track.id").alias("track_id"),
        _zoneless(F.col("p.played_at")).alias("played_at"))


def stage_library(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "playlists": stage_playlists(raw["playlists"]),
        "playlist_tracks": stage_playlist_tracks(raw["playlist_tracks"]),
        "saved_tracks": stage_saved_tracks(raw["saved_tracks"]),
        "recently_played": stage_recently_played(raw["recently_played"]),
        "tracks": stage_tracks(raw["tracks"]),
        "albums": stage_albums(raw["albums"]),
        "artists": stage_artists(raw["artists"]),
    }


# --- joined views --------------------------------------------------------------

def track_artist_album(tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per track and credited artist, with album and catalog artist details.

    The credits are exploded in place (no join back to the tracks); albums and
    catalog artists are left-joined by id.
    """
    credits = tracks.select(
        "track_id", "track_name", "duration_ms", "is_explicit", F.col("popularity").alias("track_popularity"),
        "album_id", "primary_artist_id", F.explode("artists").alias("a"))
    alb = albums.select("album_id", "album_name", "album_type", "release_date_raw")
    art = artists.select("artist_id", F.col("popularity").alias("artist_popularity"),
                         F.col("follower_count").alias("artist_follower_count"),
                         F.col("primary_genre").alias("artist_primary_genre"))
    return (credits.join(alb, "album_id", "left")
            .select("*", F.col("a.id").alias("artist_id"), F.col("a.name").alias("artist_name"))
            .join(art, "artist_id", "left")
            .select("track_id", "track_name", "duration_ms", "is_explicit", "track_popularity", "album_id",
                    "album_name", "album_type", "release_date_raw",
                    release_year("release_date_raw").alias("release_year"), "artist_id", "artist_name",
                    (F.col("artist_id") == F.col("primary_artist_id")).alias("is_primary_artist"),
                    "artist_popularity", "artist_follower_count", "artist_primary_genre"))


def playlist_tracks_enriched(memberships: DataFrame, playlists: DataFrame, taa: DataFrame) -> DataFrame:
    """Memberships of known playlists with the primary credit's track details."""
    primary = taa.where(F.col("is_primary_artist")).select(
        "track_id", "track_name", "duration_ms", "is_explicit", "track_popularity", "album_id",
        "album_name", "release_year", "artist_id", "artist_name", "artist_primary_genre")
    return (memberships.select("playlist_track_id", "playlist_id", "track_id", "added_at")
            .join(playlists.select("playlist_id", "playlist_name"), "playlist_id")
            .join(primary, "track_id", "left")
            .select("playlist_track_id", "playlist_id", "playlist_name", "track_id", "added_at",
                    "track_name", "duration_ms", "is_explicit", "track_popularity", "album_id",
                    "album_name", "release_year", "artist_id", "artist_name", "artist_primary_genre"))


# --- marts ---------------------------------------------------------------------

def library_summary(st: dict[str, DataFrame]) -> DataFrame:
    """One-row snapshot: entity counts, hours, explicit share and singleton albums.

    Every figure is a scalar aggregate of one staged table.
    """
    def count(name):
        return st[name].agg(F.count(F.lit(1))).scalar()

    tracks = st["tracks"]
    singles = tracks.groupBy("album_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 1) \
        .agg(F.count(F.lit(1))).scalar()
    track_stats = tracks.agg(
        half_away_round(F.sum("duration_ms").cast("double") / F.lit(3_600_000.0), 1).alias("total_library_hours"),
        half_away_round(F.avg(F.when(F.col("is_explicit"), 1.0).otherwise(0.0)), 3).alias("explicit_track_share"))
    return track_stats.select(
        count("playlists").alias("playlist_count"), count("tracks").alias("unique_track_count"),
        count("artists").alias("unique_artist_count"), count("albums").alias("unique_album_count"),
        count("saved_tracks").alias("saved_track_count"),
        count("recently_played").alias("recently_played_count"),
        count("playlist_tracks").alias("total_playlist_track_rows"),
        "total_library_hours", "explicit_track_share", singles.alias("singleton_album_count"))


def artist_concentration(taa: DataFrame, enriched: DataFrame, artists: DataFrame) -> DataFrame:
    """Per primary artist: library tracks, playlists reached, catalog details, share of credits.

    Distinct counts are computed as a grouped distinct then a count, which
    shuffles once on (artist, member) instead of collecting sets per artist.
    """
    prim = taa.where(F.col("is_primary_artist")).select("artist_id", "artist_name", "track_id")
    tracks = (prim.distinct().groupBy("artist_id", "artist_name")
              .agg(F.count("track_id").alias("track_count")))
    reach = (enriched.where(F.col("artist_id").isNotNull()).select("artist_id", "playlist_id").distinct()
             .groupBy("artist_id").agg(F.count("playlist_id").alias("playlist_count")))
    cat = artists.select("artist_id", F.col("popularity").alias("artist_popularity"), "follower_count",
                         "primary_genre")
    out = (tracks.join(reach, "artist_id", "left").join(cat, "artist_id", "left")
           .select("artist_id", "artist_name", "track_count",
                   F.coalesce("playlist_count", F.lit(0)).cast("bigint").alias("playlist_count"),
                   "artist_popularity", "follower_count", "primary_genre"))
    return share_of_total(out, "track_count", "pct_of_library_tracks", 4)


def memberships(enriched: DataFrame) -> DataFrame:
    return enriched.select("playlist_id", "track_id").where(F.col("track_id").isNotNull()).distinct()


def _compared(enriched: DataFrame, playlists: DataFrame, chosen: DataFrame | None = None) -> DataFrame:
    """Playlist pairs ``a`` and ``b`` (id, name, distinct tracks) with their shared tracks and Jaccard similarity.

    Without ``chosen``, these are the pairs that share a track; with it, all pairs of the chosen playlists.
    """
    from quarry.session import cut_lineage
    m = memberships(enriched)
    if chosen is not None:
        m = m.join(chosen, "playlist_id", "left_semi")
    m = cut_lineage(m)
    sizes = m.groupBy("playlist_id").agg(F.count(F.lit(1)).alias("n"))
    if chosen is not None:
        sizes = chosen.join(sizes, "playlist_id", "left")
    sets = sizes.join(playlists.select("playlist_id", "playlist_name"), "playlist_id", "left")
    union = F.col("a.n") + F.col("b.n") - F.col("shared")
    return described_pairs(m, sets, "playlist_id", "track_id", every=chosen is not None).withColumn(
        "jaccard", half_away_round(safe_ratio(F.col("shared"), union), 4))


def playlist_similarity(enriched: DataFrame, playlists: DataFrame) -> DataFrame:
    """Every pair of playlists sharing a track, with overlap counts and Jaccard similarity."""
    return _compared(enriched, playlists).select(
        F.col("a.playlist_id").alias("playlist_id_a"), F.col("a.playlist_name").alias("playlist_name_a"),
        F.col("b.playlist_id").alias("playlist_id_b"), F.col("b.playlist_name").alias("playlist_name_b"),
        F.col("shared").alias("shared_track_count"), F.col("a.n").alias("track_count_a"),
        F.col("b.n").alias("track_count_b"), F.col("jaccard").alias("jaccard_similarity"))


def similarity_matrix(enriched: DataFrame, profile: DataFrame, playlists: DataFrame,
                      selection: list[str] | None = None) -> DataFrame:
    """Square long-form matrix over the chosen non-empty playlists, keyed by id."""
    chosen = profile.select("playlist_id").distinct()
    if selection is not None:
        chosen = chosen.where(F.col("playlist_id").isin(list(selection)))

    def cell(row: str, col: str) -> Column:
        return F.struct(F.col(f"{row}.playlist_id").alias("row_id"), F.col(f"{row}.playlist_name").alias("row_name"),
                        F.col(f"{col}.playlist_id").alias("col_id"), F.col(f"{col}.playlist_name").alias("col_name"),
                        F.when(F.col("shared") > 0, F.col("jaccard")).otherwise(0.0).alias("jaccard"))

    diagonal = chosen.join(playlists.select("playlist_id", "playlist_name"), "playlist_id", "left")
    return (_compared(enriched, playlists, chosen).select(F.inline(F.array(cell("a", "b"), cell("b", "a"))))
            .unionByName(diagonal.select(
                F.col("playlist_id").alias("row_id"), F.col("playlist_name").alias("row_name"),
                F.col("playlist_id").alias("col_id"), F.col("playlist_name").alias("col_name"),
                F.lit(None).cast("double").alias("jaccard"))))


def release_year_trends(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    years = (tracks.select("album_id").join(albums.select("album_id", "release_date_raw"), "album_id", "left")
             .select(release_year("release_date_raw").alias("release_year"))
             .where(F.col("release_year").isNotNull())
             .groupBy("release_year").agg(F.count(F.lit(1)).alias("track_count")))
    return share_of_total(years, "track_count", "pct_of_library", 4)


def playlist_profile(enriched: DataFrame, playlists: DataFrame) -> DataFrame:
    """Per non-empty playlist: size, diversity, popularity, release year, explicit share, top artist.

    One shuffle of the memberships: rows are first reduced to one row per
    (playlist, artist) with partial sums and counts, and every playlist figure
    (including the top artist) is computed from those few rows per playlist.
    """
    per_artist = enriched.groupBy("playlist_id", "artist_id", "artist_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("track_popularity").alias("pop_sum"), F.count("track_popularity").alias("pop_n"),
        F.sum("release_year").alias("year_sum"), F.count("release_year").alias("year_n"),
        F.sum(F.when(F.col("is_explicit"), 1).otherwise(0)).alias("explicit_n"))
    # Largest (artist_id, artist_name) group; ties to the smallest artist id with
    # the NULL artist last.
    top_key = F.struct((-F.col("n")).alias("neg_n"), F.col("artist_id").isNull().alias("is_null"),
                       F.col("artist_id"), F.col("artist_name"))
    stats = per_artist.groupBy("playlist_id").agg(
        F.sum("n").alias("track_count"),
        F.count_distinct("artist_id").alias("unique_artist_count"),
        (F.sum("pop_sum") / F.sum("pop_n")).alias("_pop"),
        (F.sum("year_sum").cast("double") / F.sum("year_n")).alias("_year"),
        (F.sum("explicit_n").cast("double") / F.sum("n")).alias("_explicit"),
        F.min_by(F.struct("artist_name", "n"), top_key).alias("top"))
    return (stats.join(playlists.select("playlist_id", "playlist_name", "is_public"), "playlist_id", "left")
            .select("playlist_id", "playlist_name", "is_public", F.col("track_count").cast("bigint").alias("track_count"),
                    "unique_artist_count",
                    half_away_round(safe_ratio("unique_artist_count", "track_count"), 4).alias("artist_diversity_ratio"),
                    half_away_round(F.col("_pop"), 1).alias("avg_track_popularity"),
                    half_away_round(F.col("_year"), 0).alias("avg_release_year"),
                    half_away_round(F.col("_explicit"), 3).alias("explicit_share"),
                    F.col("top.artist_name").alias("top_artist_name"),
                    F.col("top.n").alias("top_artist_track_count"),
                    half_away_round(safe_ratio(F.col("top.n"), F.col("track_count")), 4).alias("top_artist_share")))


def top_artists(concentration: DataFrame, k: int = 15) -> DataFrame:
    """The k artists reaching the most playlists, then with the most tracks (a top-k report)."""
    from pyspark.sql import Window
    order = [F.col("playlist_count").desc(), F.col("track_count").desc(),
             F.col("artist_id").asc(), F.col("artist_name").asc()]
    # Spark plans sort + limit as a per-task top-k followed by a merge of k rows per
    # task; the final numbering runs over those k rows only.
    ordered = concentration.orderBy(*order).limit(k)
    return ordered.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          "artist_id", "artist_name", "playlist_count", "track_count")


RANKING_METRICS = ["artist_diversity_ratio", "explicit_share", "track_count", "top_artist_share"]


def playlist_rankings(profile: DataFrame) -> DataFrame:
    """All playlists ranked by each metric, descending with NULLs last, ties by id."""
    long = profile.select(
        "playlist_id", "playlist_name", "top_artist_name",
        *[F.col(m).cast("double").alias(m) for m in RANKING_METRICS]).unpivot(
        ["playlist_id", "playlist_name", "top_artist_name"], RANKING_METRICS, "metric", "value")
    order = [F.col("value").desc_nulls_last(), F.col("playlist_id").asc()]
    return ranked(in_ranges(long, "metric", *order), ["metric"], order).select(
        "metric", F.col("rank").cast("bigint").alias("rank"), "playlist_id", "playlist_name",
        "value", F.when(F.col("metric") == "top_artist_share", F.col("top_artist_name")).alias("top_artist_name"))


def singleton_albums(tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    singles = (tracks.where(F.col("album_id").isNotNull()).groupBy("album_id")
               .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 1).select("album_id"))
    return (singles.join(albums, "album_id")
            .join(artists.select(F.col("artist_id").alias("primary_artist_id"), "artist_name"),
                  "primary_artist_id", "left")
            .select("album_id", "album_name", "artist_name", "release_date_raw"))


def orphan_artist_credits(taa: DataFrame, profiles: DataFrame) -> DataFrame:
    """Credited artist ids with no catalog record."""
    return (taa.where(F.col("artist_id").isNotNull())
            .join(profiles.select("artist_id"), "artist_id", "left_anti")
            .groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"),
                                      F.count(F.lit(1)).alias("credit_count"),
                                      F.count_distinct("track_id").alias("track_count")))


def nearest_neighbours(similarity: DataFrame, playlists: DataFrame, k: int = 5) -> DataFrame:
    """Each playlist's k most similar playlists (a top-k per group, bounded by k).

    Each task keeps its own k best of a playlist before rows are shuffled; names join the result.
    """
    from pyspark.sql import Window

    def side(own: str, other: str) -> Column:
        return F.struct(F.col(f"playlist_id_{own}").alias("playlist_id"),
                        F.col(f"playlist_id_{other}").alias("neighbour_id"), "shared_track_count", "jaccard_similarity")

    both = similarity.select(F.inline(F.array(side("a", "b"), side("b", "a"))))
    w = Window.partitionBy("playlist_id").orderBy(F.col("jaccard_similarity").desc(),
                                                  F.col("shared_track_count").desc(), F.col("neighbour_id").asc())
    names = playlists.select(F.col("playlist_id").alias("neighbour_id"), F.col("playlist_name").alias("neighbour_name"))
    return (both.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .join(names, "neighbour_id", "left")
            .select("playlist_id", "rank", "neighbour_id", "neighbour_name", "shared_track_count",
                    "jaccard_similarity"))


def track_suggestions(neighbours: DataFrame, members: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """For each playlist, the k best tracks that its neighbours hold and it does not.

    A track scores the summed similarity of the neighbours that hold it.
    """
    from pyspark.sql import Window
    held = members.select(F.col("playlist_id").alias("neighbour_id"), "track_id")
    scored = (neighbours.join(held, "neighbour_id").join(members, ["playlist_id", "track_id"], "left_anti")
              .groupBy("playlist_id", "track_id")
              .agg(half_away_round(F.sum("jaccard_similarity"), 4).alias("score"), F.count("*").alias("supporter_count")))
    best = Window.partitionBy("playlist_id").orderBy(F.desc("score"), F.desc("supporter_count"), "track_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .join(tracks.select("track_id", "track_name"), "track_id", "left")
            .select("playlist_id", "rank", "track_id", "track_name", "score", "supporter_count"))


def listening_sessions(plays: DataFrame, pause_minutes: int = 30, ranges: int | None = None) -> DataFrame:
    """Plays (track_id, played_at) of one listener, cut into sessions by pauses longer than ``pause_minutes``.

    Repeated plays count once, and plays without a time do not count.  All plays form one order; a
    range of it learns from the earlier ones when the last play was and when its session began.
    """
    once = plays.where("played_at is not null").select("track_id", "played_at").distinct()
    rows = running(in_ranges(once, "played_at", ranges=ranges), [], ["played_at"], "previous", F.col("played_at"),
                   "max", before=True)
    pause = F.timestamp_add("MINUTE", F.lit(pause_minutes), F.col("previous"))
    begins = F.when(F.col("previous").isNull() | (F.col("played_at") > pause), F.col("played_at"))
    return (running(rows, [], ["played_at"], "session_start", begins, "max").groupBy("session_start")
            .agg(F.max("played_at").alias("session_end"), F.count("*").alias("play_count"),
                 F.count_distinct("track_id").alias("track_count")))


PROFILE = T.StructType([*(T.StructField(name, S) for name in ("id", "display_name", "country", "product")),
                        T.StructField("followers", T.StructType([T.StructField("total", T.LongType())])),
                        T.StructField("images", T.ArrayType(T.StructType([T.StructField("url", S)])))])


def raw_profile(pages: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Raw envelope (id, data, loaded_at) of the landed account profiles."""
    return pages.select(F.from_json("body", PROFILE)["id"].alias("id"), F.col("body").alias("data"),
                        loaded_at_literal(loaded_at).alias("loaded_at"))


def typed_profile(pages: DataFrame) -> DataFrame:
    """One typed row for each landed account profile."""
    return pages.select(F.from_json("body", PROFILE).alias("p")).select(
        F.col("p.id").alias("profile_id"), "p.display_name", "p.country", "p.product",
        F.col("p.followers.total").alias("follower_count"), F.get("p.images", F.lit(0))["url"].alias("image_url"))
