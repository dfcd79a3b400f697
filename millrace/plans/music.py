"""Music catalogue models: three staging models and the reporting marts.

Every model is a function of DataFrames, so a mart and the staging models it
reads form one plan: Catalyst inlines the staging projections, pushes the
release-date and name filters into the Parquet scans and prunes columns.

Grain and naming follow the catalogue warehouse: ``albums`` has one row per
*track*, so ``album_count`` counts track rows and album popularity means are
weighted by track rows; ``artist_id`` is the album's first artist while
``artist_0`` is the track's first artist name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import half_up_percent
from millrace.operators.ranking import rank_by_histogram, top_k

ALBUM_COLUMNS = ["track_id", "track_name", "track_number", "duration_ms", "duration_sec", "album_id",
                 "album_name", "album_type", "total_tracks", "release_date", "label", "album_popularity",
                 "artist_id", "artist_0"]
ARTIST_COLUMNS = ["artist_id", "name", "artist_popularity", "followers",
                  "genre_0", "genre_1", "genre_2", "genre_3", "genre_4"]


def release_year(col: str = "release_date"):
    return F.year(col).cast("long")


# ---- staging -------------------------------------------------------------

def stage_albums(album_tracks: DataFrame) -> DataFrame:
    """Raw album-track rows that have a release date, without the load date."""
    return album_tracks.where(F.col("release_date").isNotNull()).select(*ALBUM_COLUMNS)


def stage_artists(artist_profiles: DataFrame) -> DataFrame:
    """Raw artist rows that have a name (an empty name is kept), without the load date."""
    return artist_profiles.where(F.col("name").isNotNull()).select(*ARTIST_COLUMNS)


def stage_tracks(track_stats: DataFrame) -> DataFrame:
    """Track id, popularity and explicit flag of every raw track row."""
    return track_stats.select("track_id", "track_popularity", "explicit")


def dated_track_pairs(track_stats: DataFrame, album_tracks: DataFrame) -> DataFrame:
    """Every (track row, dated album row) pair with equal track_id.

    Only the columns the marts use are carried; the join shuffles both sides on
    track_id unless AQE sees one side small enough to broadcast.
    """
    albums = album_tracks.where(F.col("release_date").isNotNull())
    return stage_tracks(track_stats).join(albums, "track_id")


def track_album_rows(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Tracks joined to staged albums, with the columns that marts over both use.

    A build writes these rows once for all of its marts.
    """
    return tracks.join(albums, "track_id").select(
        "track_id", "track_popularity", "explicit", "track_name", "duration_sec", "album_name", "release_date",
        "artist_id", "artist_0")


def track_album_artist_rows(tracks: DataFrame, albums: DataFrame, artists: DataFrame) -> DataFrame:
    """Tracks joined to staged albums on track_id, then to staged artists on artist_id.

    The artist side is a dimension; AQE broadcasts it when its measured size is
    below the broadcast threshold and otherwise splits skewed artist_id
    partitions (one artist can hold a large share of album rows).
    """
    return tracks.join(albums, "track_id").join(artists, "artist_id")


# ---- marts ---------------------------------------------------------------

def album_overview(albums: DataFrame) -> DataFrame:
    """Per (album, album artist, first track artist): distinct tracks, mean
    length in seconds and earliest release date."""
    return (albums.groupBy("album_id", "album_name", "artist_id", "artist_0")
            .agg(F.count_distinct("track_id").alias("track_count"),
                 F.avg("duration_sec").alias("avg_track_length_sec"),
                 F.min("release_date").alias("album_release_date")))


def album_type_distribution(albums: DataFrame) -> DataFrame:
    """Track rows per album type and release year."""
    return (albums.groupBy("album_type", release_year().alias("release_year"))
            .agg(F.count(F.lit(1)).alias("album_count")))


def artist_summary(artists: DataFrame, min_followers: int = 10000) -> DataFrame:
    """Artists with more than ``min_followers`` followers."""
    return (artists.where(F.col("followers") > min_followers)
            .select("artist_id", F.col("name").alias("artist_name"), "followers", "artist_popularity",
                    "genre_0", "genre_1"))


def avg_album_popularity_by_year(albums: DataFrame) -> DataFrame:
    """Mean album popularity per release year, weighted by track rows."""
    return (albums.groupBy(release_year().alias("release_year"))
            .agg(F.avg("album_popularity").alias("avg_album_popularity")))


def avg_popularity(pairs: DataFrame) -> DataFrame:
    """Mean track popularity per release year over dated (track, album) pairs."""
    return (pairs.groupBy(release_year().alias("release_year"))
            .agg(F.avg("track_popularity").alias("avg_popularity")))


def explicit_percent_by_genre(rows: DataFrame, min_tracks: int = 5) -> DataFrame:
    """Share of explicit tracks per primary artist genre ('Unknown' when NULL),
    for genres with more than ``min_tracks`` joined rows."""
    return (rows.groupBy(F.coalesce("genre_0", F.lit("Unknown")).alias("genre"))
            .agg(F.count(F.lit(1)).alias("total_tracks"),
                 F.count_if(F.col("explicit")).alias("explicit_tracks"))
            .where(F.col("total_tracks") > min_tracks)
            .withColumn("explicit_percentage", half_up_percent("explicit_tracks", "total_tracks")))


def explicit_vs_clean(pairs: DataFrame) -> DataFrame:
    """Pairs and mean popularity per release year and explicit flag."""
    return (pairs.groupBy(release_year().alias("release_year"), "explicit")
            .agg(F.count(F.lit(1)).alias("track_count"),
                 F.avg("track_popularity").alias("avg_popularity")))


def genre_popularity(artists: DataFrame) -> DataFrame:
    """Artist rows, mean popularity and mean followers per non-NULL primary genre."""
    return (artists.where(F.col("genre_0").isNotNull())
            .groupBy(F.col("genre_0").alias("primary_genre"))
            .agg(F.count(F.lit(1)).alias("artist_count"),
                 F.avg("artist_popularity").alias("avg_popularity"),
                 F.avg("followers").alias("avg_followers")))


def label_performance(albums: DataFrame) -> DataFrame:
    """Track rows and mean album popularity per label ('' and NULL apart)."""
    return (albums.groupBy("label")
            .agg(F.count(F.lit(1)).alias("album_count"),
                 F.avg("album_popularity").alias("avg_popularity")))


def longest_tracks(albums: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` longest tracks, in minutes; ties by track_id."""
    best = top_k(albums, [F.col("duration_sec").desc_nulls_last(), F.col("track_id").asc_nulls_last()], k)
    return best.select("track_name", "artist_0", (F.col("duration_sec") / 60).alias("duration_min"))


def one_hit_wonders(albums: DataFrame) -> DataFrame:
    """Track-artist names with exactly one distinct track."""
    return (albums.groupBy("artist_0")
            .agg(F.count_distinct("track_id").alias("track_count"))
            .where(F.col("track_count") == 1))


def short_popular_tracks(tracks: DataFrame, albums: DataFrame, max_sec: float = 90, k: int = 10) -> DataFrame:
    """The ``k`` most popular tracks shorter than ``max_sec`` seconds."""
    return short_popular_rows(tracks.join(albums, "track_id"), max_sec, k)


def short_popular_rows(pairs: DataFrame, max_sec: float = 90, k: int = 10) -> DataFrame:
    """:func:`short_popular_tracks` of rows already joined."""
    best = top_k(pairs.where(F.col("duration_sec") < max_sec), [F.col("track_popularity").desc_nulls_last(), F.col("track_id").asc_nulls_last()], k)
    return best.select("track_name", "artist_0", "duration_sec", "track_popularity")


def top_artist_by_followers(artist_profiles: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` staged artists with the most followers.

    Ties go by artist_id, then newest load first, so it reads the raw rows
    (which still carry the load date) with the staging filter applied.
    """
    named = artist_profiles.where(F.col("name").isNotNull())
    best = top_k(named, [F.col("followers").desc_nulls_last(), F.col("artist_id").asc_nulls_last(),
                         F.col("ingestion_date").desc_nulls_last()], k)
    return best.select("name", "followers", "artist_popularity")


def top_artist_by_popularity(artists: DataFrame) -> DataFrame:
    """All staged artists, most popular first (no limit).

    Popularity has about a hundred values, so the id is a second key; it lets
    the sort spread equally popular artists over many tasks.
    """
    return (artists.orderBy(F.col("artist_popularity").desc_nulls_last(), "artist_id")
            .select("name", "artist_popularity", "followers"))


def top_artists_followers_and_popularity(rows: DataFrame) -> DataFrame:
    """Mean track popularity per (artist name, followers), not per artist id."""
    return (rows.groupBy(F.col("name").alias("artist_name"), "followers")
            .agg(F.avg("track_popularity").alias("avg_track_popularity")))


def top_tracks(albums: DataFrame, tracks: DataFrame, min_popularity: int = 80) -> DataFrame:
    """Staged tracks with popularity of at least ``min_popularity``."""
    return top_rows(albums.join(tracks, "track_id"), min_popularity)


def top_rows(pairs: DataFrame, min_popularity: int = 80) -> DataFrame:
    """:func:`top_tracks` of rows already joined."""
    return (pairs.where(F.col("track_popularity") >= min_popularity)
            .select("track_id", "track_name", "album_name", "track_popularity", "release_date",
                    "artist_id", "artist_0"))


def top_tracks_by_day(pairs: DataFrame) -> DataFrame:
    """Rank every dated (track, album) pair by popularity within its release
    year; ties share a rank and leave gaps, NULL popularity ranks last."""
    rows = pairs.select(release_year().alias("release_year"), "track_id", "track_popularity")
    return rank_by_histogram(rows, ["release_year"], "track_popularity", "rank")


def track_length_trend(albums: DataFrame, max_sec: float = 600) -> DataFrame:
    """Mean track length per release year for tracks under ``max_sec`` seconds."""
    return (albums.where(F.col("duration_sec") < max_sec)
            .groupBy(release_year().alias("release_year"))
            .agg(F.avg("duration_sec").alias("avg_duration_sec")))


def latest_rows(df: DataFrame, key: str, loaded: str) -> DataFrame:
    """One row per non-NULL key: the newest load, ties to the greatest row.

    A partial ``max`` over ``struct(loaded, other columns...)`` (NULLs lowest),
    so a key reloaded many times never gathers its rows in one task.
    """
    rest = [c for c in df.columns if c not in (key, loaded)]
    best = (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max(F.struct(loaded, *rest)).alias("_r")))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in rest], F.col(f"_r.{loaded}").alias(loaded)) \
        .select(*df.columns)
