"""Approximate set similarity and distinct counts for libraries too large for exact pairs.

MinHash signatures are plain grouped ``min`` aggregates (one per hash
function), so they reduce map-side like any other aggregate and no set is ever
collected.  Candidate pairs come from LSH banding: playlists whose signatures
agree on a whole band share a bucket; buckets are paired with the same
skew-safe blocked pair generator as the exact similarity, and each candidate's
Jaccard is estimated from the full signature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.pairs import shared_item_pairs


def minhash_signatures(members: DataFrame, set_col: str, item_col: str, num_hashes: int = 256,
                       seed: int = 42) -> DataFrame:
    """(set, signature array<bigint>) with signature[i] = min over items of h_i(item)."""
    aggs = [F.min(F.xxhash64(F.col(item_col), F.lit(seed * 100_003 + i))).alias(f"h{i}")
            for i in range(num_hashes)]
    sig = members.groupBy(set_col).agg(*aggs)
    return sig.select(set_col, F.array(*[F.col(f"h{i}") for i in range(num_hashes)]).alias("signature"))


def approx_similar_pairs(members: DataFrame, set_col: str, item_col: str, threshold: float = 0.5,
                         num_hashes: int = 256, rows_per_band: int = 4, seed: int = 42) -> DataFrame:
    """Unordered set pairs (a < b) whose estimated Jaccard similarity is at least ``threshold``.

    With 64 bands of 4 rows a pair of true similarity 0.6 becomes a candidate
    with probability above 0.999; the estimate from 256 hashes has standard
    error at most 0.032.
    """
    sig = minhash_signatures(members, set_col, item_col, num_hashes, seed)
    bands = num_hashes // rows_per_band
    buckets = sig.select(set_col, F.inline(F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(*[F.get("signature", b * rows_per_band + r) for r in range(rows_per_band)])
                 .alias("bucket"))
        for b in range(bands)])))
    keyed = buckets.select(set_col, F.concat_ws(":", "band", "bucket").alias("_bucket")).distinct()
    candidates = shared_item_pairs(keyed, set_col, "_bucket").select("set_a", "set_b")
    a = sig.select(F.col(set_col).alias("set_a"), F.col("signature").alias("sig_a"))
    b = sig.select(F.col(set_col).alias("set_b"), F.col("signature").alias("sig_b"))
    same = F.size(F.filter(F.zip_with("sig_a", "sig_b", lambda x, y: x == y), lambda v: v))
    est = same.cast("double") / F.lit(float(num_hashes))
    return (candidates.join(a, "set_a").join(b, "set_b")
            .select(F.col("set_a").alias(f"{set_col}_a"), F.col("set_b").alias(f"{set_col}_b"),
                    est.alias("est_jaccard"))
            .where(F.col("est_jaccard") >= threshold))


def approx_reach(taa: DataFrame, enriched: DataFrame, concentration: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of playlists and tracks per primary artist.

    rsd = 0.01 keeps the relative standard error at 1%; sketches merge across
    tasks, so an artist with a huge reach costs one sketch, not a set.
    """
    ids = concentration.select("artist_id").distinct()
    tracks = (taa.where(F.col("is_primary_artist")).groupBy("artist_id")
              .agg(F.approx_count_distinct("track_id", rsd).alias("est_track_count")))
    reach = (enriched.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
             .agg(F.approx_count_distinct("playlist_id", rsd).alias("est_playlist_count")))
    return (ids.join(reach, "artist_id", "left").join(tracks, "artist_id", "left")
            .select("artist_id", F.coalesce("est_playlist_count", F.lit(0)).cast("bigint").alias("est_playlist_count"),
                    F.coalesce("est_track_count", F.lit(0)).cast("bigint").alias("est_track_count")))
