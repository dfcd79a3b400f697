"""Keep the aggregated music marts current from each load's new rows.

What the marts need of earlier loads is kept as totals that can be merged: counts
and sums add up, first and last values compare.  A load adds its own rows to them and
writes the marts anew from the totals.  Earlier rows are read again only as join
partners: a new track may belong to an album of an earlier load, and the other way round.
The artists, a small table, are read whole.

A load's tables become visible together when ``mart_loads`` is written at the end.
A load that died is simply given again, and a finished one changes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import half_up_percent
from millrace.operators.table_store import TableStore
from millrace.plans import music

ALBUM = ["album_id", "album_name", "artist_id", "artist_0"]
ALBUM_TOTALS = [*ALBUM, "album_type", "release_year", "label"]
PAIR_TOTALS = ["release_year", "explicit", "artist_id"]
LOADS = "mart_loads"


def _sum_and_count(column: str, name: str, only: Column | None = None) -> list[Column]:
    value = F.col(column) if only is None else F.when(only, F.col(column))
    return [F.sum(value).alias(f"{name}_sum"), F.count(value).alias(f"{name}_count")]


def _mean(name: str) -> Column:
    return F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))


def album_totals(albums: DataFrame, max_sec: float = 600) -> DataFrame:
    """Totals of staged album rows, fine enough for every mart over albums."""
    return albums.groupBy(*ALBUM, "album_type", music.release_year().alias("release_year"), "label").agg(
        F.count(F.lit(1)).alias("rows"), *_sum_and_count("duration_sec", "duration"),
        *_sum_and_count("duration_sec", "short", F.col("duration_sec") < max_sec),
        *_sum_and_count("album_popularity", "popularity"), F.min("release_date").alias("first_release"),
        F.min("track_id").alias("first_track"), F.max("track_id").alias("last_track"))


def pair_totals(pairs: DataFrame) -> DataFrame:
    """Totals of joined (track, album) rows per release year, explicit flag and album artist."""
    return pairs.groupBy(*PAIR_TOTALS).agg(F.count(F.lit(1)).alias("rows"), *_sum_and_count("track_popularity", "popularity"))


def merge_totals(kept: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Add new totals to kept ones: ``first_*`` and ``last_*`` compare, all others add up."""
    merge = {"first": F.min, "last": F.max}
    return kept.unionByName(new).groupBy(*keys).agg(*[
        merge.get(c.split("_")[0], F.sum)(c).alias(c) for c in new.columns if c not in keys])


def marts(albums: DataFrame, track_counts: DataFrame, pairs: DataFrame, artists: DataFrame) -> dict[str, DataFrame]:
    """The aggregated marts from merged totals and the staged artists."""
    year = albums.groupBy("release_year")
    overview = albums.groupBy(*ALBUM).agg(_mean("duration").alias("avg_track_length_sec"),
                                          F.min("first_release").alias("album_release_date"))
    same_album = [F.col(f"o.{c}").eqNullSafe(F.col(f"t.{c}")) for c in ALBUM]
    by_artist = pairs.join(artists, "artist_id")
    explicit = F.coalesce(F.sum(F.when(F.col("explicit"), F.col("rows"))), F.lit(0))
    rows = F.sum("rows")
    return {
        "album_overview": overview.alias("o").join(track_counts.alias("t"), same_album).select(
            *[f"o.{c}" for c in ALBUM], "track_count", "avg_track_length_sec", "album_release_date"),
        "album_type_distribution": albums.groupBy("album_type", "release_year").agg(rows.alias("album_count")),
        "avg_album_popularity_by_year": year.agg(_mean("popularity").alias("avg_album_popularity")),
        "label_performance": albums.groupBy("label").agg(rows.alias("album_count"),
                                                         _mean("popularity").alias("avg_popularity")),
        # One distinct track is one whose first and last id are the same.
        "one_hit_wonders": albums.groupBy("artist_0").agg(F.min("first_track").alias("a"), F.max("last_track").alias("b"))
        .where(F.col("a") == F.col("b")).select("artist_0", F.lit(1).cast("long").alias("track_count")),
        "track_length_trend": year.agg(_mean("short").alias("avg_duration_sec"), F.sum("short_count").alias("n"))
        .where(F.col("n") > 0).drop("n"),
        "avg_popularity": pairs.groupBy("release_year").agg(_mean("popularity").alias("avg_popularity")),
        "explicit_vs_clean": pairs.groupBy("release_year", "explicit").agg(
            rows.alias("track_count"), _mean("popularity").alias("avg_popularity")),
        "genre_popularity": music.genre_popularity(artists),
        "explicit_percent_by_genre": by_artist.groupBy(F.coalesce("genre_0", F.lit("Unknown")).alias("genre")).agg(
            rows.alias("total_tracks"), explicit.alias("explicit_tracks")).where(F.col("total_tracks") > 5)
        .withColumn("explicit_percentage", half_up_percent("explicit_tracks", "total_tracks")),
        "top_artists_followers_and_popularity": by_artist.groupBy(F.col("name").alias("artist_name"), "followers").agg(
            _mean("popularity").alias("avg_track_popularity")),
    }


def mart_versions(store: TableStore) -> dict[str, int]:
    """The versions of marts and totals after the last finished load."""
    return json.loads(store.note(LOADS) or "{}")


def read_mart(store: TableStore, name: str) -> DataFrame:
    return store.read(name, mart_versions(store)[name])


def absorb_load(store: TableStore, load: str, album_tracks: DataFrame, track_stats: DataFrame,
                artist_profiles: DataFrame) -> bool:
    """Bring the marts up to date with the new rows of one load; False if that load is finished already."""
    if store.exists(LOADS) and not store.read(LOADS).where(F.col("load") == load).isEmpty():
        return False
    versions = mart_versions(store)

    def grow(name: str, rows: DataFrame) -> DataFrame:
        """Add rows to a kept table; returns those of earlier loads."""
        kept = store.read(name, versions[name]) if name in versions else rows.limit(0)
        versions[name] = store.append(name, rows, versions[name]) if name in versions else store.replace(name, rows)
        return kept

    def merge(name: str, totals: DataFrame, keys: list[str]) -> DataFrame:
        if name in versions:
            totals = merge_totals(store.read(name, versions[name]), totals, keys)
        versions[name] = store.replace(name, totals)
        return store.read(name, versions[name])

    new_albums, new_tracks = music.stage_albums(album_tracks), music.stage_tracks(track_stats)
    placed = new_albums.select("track_id", music.release_year().alias("release_year"), "artist_id")
    old_placed, old_tracks = grow("placed_tracks", placed), grow("known_tracks", new_tracks)
    grow("known_artists", music.stage_artists(artist_profiles))
    pairs = new_tracks.join(old_placed.unionByName(placed), "track_id").unionByName(
        old_tracks.join(placed, "track_id").select(*new_tracks.columns, "release_year", "artist_id"))

    # Only a track that its album did not have yet adds to the number of distinct tracks.
    of_album = new_albums.select(*ALBUM, "track_id").distinct()
    if "album_track_ids" in versions:
        known = store.read("album_track_ids", versions["album_track_ids"]).alias("k")
        of_album = of_album.alias("n").join(known, [F.col(f"n.{c}").eqNullSafe(F.col(f"k.{c}")) for c in of_album.columns],
                                            "left_anti")
    grow("album_track_ids", of_album)
    built = marts(merge("album_totals", album_totals(new_albums), ALBUM_TOTALS),
                  merge("album_track_counts", of_album.groupBy(*ALBUM).agg(F.count("track_id").alias("track_count")), ALBUM),
                  merge("pair_totals", pair_totals(pairs), PAIR_TOTALS),
                  store.read("known_artists", versions["known_artists"]))
    versions |= store.replace_all(built)
    done = store.spark.createDataFrame([(load,)], "load string").coalesce(1)
    store.replace(LOADS, store.read(LOADS).unionByName(done) if store.exists(LOADS) else done, note=json.dumps(versions))
    return True
