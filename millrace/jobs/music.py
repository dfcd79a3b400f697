"""Music catalogue results as ``(spark, source_dir)`` jobs.

Each job scans the raw tables ``album_tracks``, ``track_stats`` and
``artist_profiles`` under ``source_dir`` and returns one model or mart as a
lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL
over tables of those names; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import quality, snapshots
from millrace.operators.history_store import HistoryStore
from millrace.operators.table_store import TableStore
from millrace.plans import music
from millrace.session import work_dir
from millrace.sources.tables import read_source


def _albums(spark, source_dir):
    return read_source(spark, source_dir, "album_tracks")


def _tracks(spark, source_dir):
    return read_source(spark, source_dir, "track_stats")


def _artists(spark, source_dir):
    return read_source(spark, source_dir, "artist_profiles")


def _staged(spark, source_dir):
    return (music.stage_tracks(_tracks(spark, source_dir)),
            music.stage_albums(_albums(spark, source_dir)),
            music.stage_artists(_artists(spark, source_dir)))


# ---- staging ---------------------------------------------------------------

def stage_albums(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.stage_albums(_albums(spark, source_dir))


def stage_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.stage_artists(_artists(spark, source_dir))


def stage_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.stage_tracks(_tracks(spark, source_dir))


_ALBUM_COLS = ", ".join(music.ALBUM_COLUMNS)
_ARTIST_COLS = ", ".join(music.ARTIST_COLUMNS)
STAGE_ALBUMS_SQL = f"SELECT {_ALBUM_COLS} FROM album_tracks WHERE release_date IS NOT NULL"
STAGE_ARTISTS_SQL = f"SELECT {_ARTIST_COLS} FROM artist_profiles WHERE name IS NOT NULL"
STAGE_TRACKS_SQL = "SELECT track_id, track_popularity, explicit FROM track_stats"

# ---- marts -----------------------------------------------------------------


def album_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.album_overview(music.stage_albums(_albums(spark, source_dir)))


ALBUM_OVERVIEW_SQL = """
SELECT album_id, album_name, artist_id, artist_0,
       count(DISTINCT track_id) AS track_count,
       avg(duration_sec) AS avg_track_length_sec,
       min(release_date) AS album_release_date
FROM album_tracks WHERE release_date IS NOT NULL
GROUP BY album_id, album_name, artist_id, artist_0
"""


def album_type_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.album_type_distribution(music.stage_albums(_albums(spark, source_dir)))


ALBUM_TYPE_DISTRIBUTION_SQL = """
SELECT album_type, CAST(year(release_date) AS BIGINT) AS release_year, count(*) AS album_count
FROM album_tracks WHERE release_date IS NOT NULL
GROUP BY 1, 2
"""


def artist_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.artist_summary(music.stage_artists(_artists(spark, source_dir)))


ARTIST_SUMMARY_SQL = """
SELECT artist_id, name AS artist_name, followers, artist_popularity, genre_0, genre_1
FROM artist_profiles WHERE name IS NOT NULL AND followers > 10000
"""


def avg_album_popularity_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.avg_album_popularity_by_year(music.stage_albums(_albums(spark, source_dir)))


AVG_ALBUM_POPULARITY_BY_YEAR_SQL = """
SELECT CAST(year(release_date) AS BIGINT) AS release_year, avg(album_popularity) AS avg_album_popularity
FROM album_tracks WHERE release_date IS NOT NULL GROUP BY 1
"""


def avg_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.avg_popularity(music.dated_track_pairs(_tracks(spark, source_dir), _albums(spark, source_dir)))


AVG_POPULARITY_SQL = """
SELECT CAST(year(a.release_date) AS BIGINT) AS release_year, avg(t.track_popularity) AS avg_popularity
FROM track_stats t JOIN album_tracks a ON t.track_id = a.track_id
WHERE a.release_date IS NOT NULL GROUP BY 1
"""


def explicit_percent_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.explicit_percent_by_genre(music.track_album_artist_rows(*_staged(spark, source_dir)))


EXPLICIT_PERCENT_BY_GENRE_SQL = """
WITH rows AS (
  SELECT coalesce(r.genre_0, 'Unknown') AS genre, t.explicit
  FROM track_stats t
  JOIN album_tracks a ON t.track_id = a.track_id AND a.release_date IS NOT NULL
  JOIN artist_profiles r ON a.artist_id = r.artist_id AND r.name IS NOT NULL
), g AS (
  SELECT genre, count(*) AS total_tracks, count(*) FILTER (WHERE explicit) AS explicit_tracks
  FROM rows GROUP BY genre HAVING count(*) > 5
)
SELECT genre, total_tracks, explicit_tracks,
       CAST((20000 * explicit_tracks + total_tracks) // (2 * total_tracks) AS DOUBLE) / 100 AS explicit_percentage
FROM g
"""


def explicit_vs_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.explicit_vs_clean(music.dated_track_pairs(_tracks(spark, source_dir), _albums(spark, source_dir)))


EXPLICIT_VS_CLEAN_SQL = """
SELECT CAST(year(a.release_date) AS BIGINT) AS release_year, t.explicit,
       count(*) AS track_count, avg(t.track_popularity) AS avg_popularity
FROM track_stats t JOIN album_tracks a ON t.track_id = a.track_id
WHERE a.release_date IS NOT NULL GROUP BY 1, 2
"""


def genre_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.genre_popularity(music.stage_artists(_artists(spark, source_dir)))


GENRE_POPULARITY_SQL = """
SELECT genre_0 AS primary_genre, count(*) AS artist_count,
       avg(artist_popularity) AS avg_popularity, avg(followers) AS avg_followers
FROM artist_profiles WHERE name IS NOT NULL AND genre_0 IS NOT NULL GROUP BY 1
"""


def label_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.label_performance(music.stage_albums(_albums(spark, source_dir)))


LABEL_PERFORMANCE_SQL = """
SELECT label, count(*) AS album_count, avg(album_popularity) AS avg_popularity
FROM album_tracks WHERE release_date IS NOT NULL GROUP BY label
"""


def longest_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.longest_tracks(music.stage_albums(_albums(spark, source_dir)))


LONGEST_TRACKS_SQL = """
SELECT track_name, artist_0, duration_sec / 60 AS duration_min
FROM album_tracks WHERE release_date IS NOT NULL
ORDER BY duration_sec DESC NULLS LAST, track_id ASC LIMIT 10
"""


def one_hit_wonders(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.one_hit_wonders(music.stage_albums(_albums(spark, source_dir)))


ONE_HIT_WONDERS_SQL = """
SELECT artist_0, count(DISTINCT track_id) AS track_count
FROM album_tracks WHERE release_date IS NOT NULL
GROUP BY artist_0 HAVING count(DISTINCT track_id) = 1
"""


def short_popular_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    tracks, albums, _ = _staged(spark, source_dir)
    return music.short_popular_tracks(tracks, albums)


SHORT_POPULAR_TRACKS_SQL = """
SELECT a.track_name, a.artist_0, a.duration_sec, t.track_popularity
FROM track_stats t JOIN album_tracks a ON t.track_id = a.track_id
WHERE a.release_date IS NOT NULL AND a.duration_sec < 90
ORDER BY t.track_popularity DESC NULLS LAST, t.track_id ASC LIMIT 10
"""


def top_artist_by_followers(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.top_artist_by_followers(_artists(spark, source_dir))


TOP_ARTIST_BY_FOLLOWERS_SQL = """
SELECT name, followers, artist_popularity FROM artist_profiles WHERE name IS NOT NULL
ORDER BY followers DESC NULLS LAST, artist_id ASC, ingestion_date DESC LIMIT 10
"""


def top_artist_by_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.top_artist_by_popularity(music.stage_artists(_artists(spark, source_dir)))


TOP_ARTIST_BY_POPULARITY_SQL = """
SELECT name, artist_popularity, followers FROM artist_profiles WHERE name IS NOT NULL
ORDER BY artist_popularity DESC NULLS LAST
"""


def top_artists_followers_and_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.top_artists_followers_and_popularity(music.track_album_artist_rows(*_staged(spark, source_dir)))


TOP_ARTISTS_FOLLOWERS_AND_POPULARITY_SQL = """
SELECT r.name AS artist_name, r.followers, avg(t.track_popularity) AS avg_track_popularity
FROM track_stats t
JOIN album_tracks a ON t.track_id = a.track_id AND a.release_date IS NOT NULL
JOIN artist_profiles r ON a.artist_id = r.artist_id AND r.name IS NOT NULL
GROUP BY r.name, r.followers
"""


def top_tracks(spark: SparkSession, source_dir: str) -> DataFrame:
    tracks, albums, _ = _staged(spark, source_dir)
    return music.top_tracks(albums, tracks)


TOP_TRACKS_SQL = """
SELECT a.track_id, a.track_name, a.album_name, t.track_popularity, a.release_date, a.artist_id, a.artist_0
FROM album_tracks a JOIN track_stats t ON a.track_id = t.track_id
WHERE a.release_date IS NOT NULL AND t.track_popularity >= 80
"""


def top_tracks_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.top_tracks_by_day(music.dated_track_pairs(_tracks(spark, source_dir), _albums(spark, source_dir)))


TOP_TRACKS_BY_DAY_SQL = """
SELECT CAST(year(a.release_date) AS BIGINT) AS release_year, t.track_id, t.track_popularity,
       CAST(rank() OVER (PARTITION BY year(a.release_date) ORDER BY t.track_popularity DESC NULLS LAST) AS BIGINT)
         AS rank
FROM track_stats t JOIN album_tracks a ON t.track_id = a.track_id
WHERE a.release_date IS NOT NULL
"""


def track_length_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return music.track_length_trend(music.stage_albums(_albums(spark, source_dir)))


TRACK_LENGTH_TREND_SQL = """
SELECT CAST(year(release_date) AS BIGINT) AS release_year, avg(duration_sec) AS avg_duration_sec
FROM album_tracks WHERE release_date IS NOT NULL AND duration_sec < 600 GROUP BY 1
"""

# ---- checks ----------------------------------------------------------------


def null_check_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Album-track rows failing the release-date not-null check."""
    return quality.null_rows(_albums(spark, source_dir), "release_date")


NULL_CHECK_ROWS_SQL = "SELECT * FROM album_tracks WHERE release_date IS NULL"


def repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track ids occurring more than once in the raw track table."""
    return quality.repeated_values(_tracks(spark, source_dir), "track_id")


REPEATED_KEYS_SQL = """
SELECT track_id AS unique_field, count(*) AS n_records FROM track_stats
WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) > 1
"""


def music_check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All declared not-null and unique checks over the music models."""
    albums, tracks, artists = _albums(spark, source_dir), _tracks(spark, source_dir), _artists(spark, source_dir)
    store = TableStore(spark, work_dir(spark, "music-checks"))
    return quality.run_checks(music_models(artists, stage_tables(store, albums, tracks, artists)), quality.MUSIC_CHECKS)


def stage_tables(store: TableStore, album_tracks: DataFrame, track_stats: DataFrame,
                 artist_profiles: DataFrame) -> dict:
    """Write what the marts share: the three staging models and the joined ``track_albums``."""
    staged = {"albums": music.stage_albums(album_tracks), "artist": music.stage_artists(artist_profiles),
              "tracks": music.stage_tracks(track_stats)}
    store.replace_all(staged | {"track_albums": music.track_album_rows(staged["tracks"], staged["albums"])})
    return {name: store.read(name) for name in (*staged, "track_albums")}


def music_models(artist_profiles: DataFrame, staged: dict) -> dict:
    """Every named music model as a lazy DataFrame over the staged tables, keyed by model name.

    The follower ranking still needs the raw artists for their load date.
    """
    albums, artists, tracks, pairs = (staged[name] for name in ("albums", "artist", "tracks", "track_albums"))
    rows = pairs.join(artists, "artist_id")
    return {
        "albums": albums,
        "artist": artists,
        "tracks": tracks,
        "album_overview": music.album_overview(albums),
        "album_type_distribution": music.album_type_distribution(albums),
        "artist_summary": music.artist_summary(artists),
        "avg_album_popularity_by_year": music.avg_album_popularity_by_year(albums),
        "avg_popularity": music.avg_popularity(pairs),
        "explicit_percent_by_genre": music.explicit_percent_by_genre(rows),
        "explicit_vs_clean": music.explicit_vs_clean(pairs),
        "genre_popularity": music.genre_popularity(artists),
        "label_performance": music.label_performance(albums),
        "longest_tracks": music.longest_tracks(albums),
        "one_hit_wonders": music.one_hit_wonders(albums),
        "short_popular_tracks": music.short_popular_rows(pairs),
        "top_artist_by_followers": music.top_artist_by_followers(artist_profiles),
        "top_artist_by_popularity": music.top_artist_by_popularity(artists),
        "top_artists_followers_and_popularity": music.top_artists_followers_and_popularity(rows),
        "top_tracks": music.top_rows(pairs),
        "top_tracks_by_day": music.top_tracks_by_day(pairs),
        "track_length_trend": music.track_length_trend(albums),
    }


# ---- history and the full build ------------------------------------------------

# The two track loads the popularity history is kept over.
TRACK_LOADS = [dt.date(2024, 5, 25), dt.date(2024, 6, 1)]


def track_snapshot_source(track_stats: DataFrame, load_date: dt.date) -> DataFrame:
    """The tracks of one load, without ids repeated within it."""
    rows = track_stats.where(F.col("ingestion_date") == F.lit(load_date))
    return snapshots.unique_source(music.stage_tracks(rows), "track_id")


def snapshot_track_popularity(history: DataFrame, track_stats: DataFrame, load_date: dt.date) -> DataFrame:
    """One check-strategy run: only a popularity change opens a new version."""
    return snapshots.snapshot_by_check(history, track_snapshot_source(track_stats, load_date), "track_id",
                                       ["track_popularity"], dt.datetime.combine(load_date, dt.time()))


def snapshot_tracks_by_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Track popularity history over the two loads; each run rewrites only
    the open versions and appends the versions it closed."""
    tracks = _tracks(spark, source_dir)
    history = HistoryStore(TableStore(spark, work_dir(spark, "track-history")), "top_tracks_snapshot", "track_id")
    empty = snapshots.empty_history(track_snapshot_source(tracks, TRACK_LOADS[0]))
    for load in TRACK_LOADS:
        history.apply(lambda current, d=load: snapshot_track_popularity(current, tracks, d), empty)
    return history.read(empty)


def build_music_marts(spark: SparkSession, source_dir: str, run_date: dt.date = TRACK_LOADS[-1],
                      store: TableStore | None = None) -> DataFrame:
    """Write every staging model and mart as a table, run the declared checks
    on the written tables, and snapshot track popularity when they pass.

    Returns the check report.  Pass the same ``store`` on every run to keep the
    history growing; without one the run starts from empty tables.
    """
    return build_marts(store or TableStore(spark, work_dir(spark, "music-marts")), _albums(spark, source_dir),
                       _tracks(spark, source_dir), _artists(spark, source_dir), run_date)


def build_marts(store: TableStore, album_tracks: DataFrame, track_stats: DataFrame, artist_profiles: DataFrame,
                run_date: dt.date) -> DataFrame:
    """One run of :func:`build_music_marts` over the given raw tables."""
    staged = stage_tables(store, album_tracks, track_stats, artist_profiles)
    built = music_models(artist_profiles, staged)
    store.replace_all({name: df for name, df in built.items() if name not in staged})
    store.replace("check_report", quality.run_checks({name: store.read(name) for name in built}, quality.MUSIC_CHECKS))
    report = store.read("check_report")
    if report.where(F.col("status") != "pass").isEmpty():
        HistoryStore(store, "top_tracks_snapshot", "track_id").apply(
            lambda current: snapshots.snapshot_by_check(current, staged["tracks"], "track_id", ["track_popularity"],
                                                        dt.datetime.combine(run_date, dt.time())),
            snapshots.empty_history(staged["tracks"]))
    return report


def latest_track_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current row per track: stale reloads (older load date) dropped,
    exact repeats merged; ties on the load date keep the greatest row."""
    return music.latest_rows(_tracks(spark, source_dir), "track_id", "ingestion_date")


LATEST_TRACK_STATS_SQL = """
SELECT track_id, track_popularity, explicit, ingestion_date FROM (
  SELECT *, row_number() OVER (PARTITION BY track_id
                               ORDER BY ingestion_date DESC NULLS LAST, track_popularity DESC NULLS LAST,
                                        explicit DESC NULLS LAST) AS rn
  FROM track_stats WHERE track_id IS NOT NULL) WHERE rn = 1
"""


def _load_sql(day: dt.date) -> str:
    return f"""SELECT track_id, any_value(track_popularity) AS track_popularity, any_value(explicit) AS explicit
  FROM track_stats WHERE ingestion_date = DATE '{day}' GROUP BY track_id HAVING count(*) = 1"""


_RUN1, _RUN2 = (f"TIMESTAMP '{d} 00:00:00'" for d in TRACK_LOADS)
SNAPSHOT_TRACKS_BY_CHECK_SQL = f"""
WITH s1 AS ({_load_sql(TRACK_LOADS[0])}), s2 AS ({_load_sql(TRACK_LOADS[1])})
SELECT h.track_id, h.track_popularity, h.explicit,
       md5(h.track_id || '|{TRACK_LOADS[0]} 00:00:00.000000') AS scd_id,
       {_RUN1} AS updated_at, {_RUN1} AS valid_from,
       CASE WHEN s2.track_id IS NOT NULL AND h.track_popularity IS DISTINCT FROM s2.track_popularity
            THEN {_RUN2} END AS valid_to
FROM s1 h LEFT JOIN s2 ON h.track_id = s2.track_id
UNION ALL
SELECT s2.track_id, s2.track_popularity, s2.explicit,
       md5(s2.track_id || '|{TRACK_LOADS[1]} 00:00:00.000000'), {_RUN2}, {_RUN2}, CAST(NULL AS TIMESTAMP)
FROM s2 LEFT JOIN s1 h ON h.track_id = s2.track_id
WHERE h.track_id IS NULL OR h.track_popularity IS DISTINCT FROM s2.track_popularity
"""
