"""Music models against the same results in SQL, on the sf0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from millrace.jobs import music as jobs
from tests.conftest import data_root
from tests.oracle import assert_same_rows

MARTS = ["stage_albums", "stage_artists", "stage_tracks", "album_overview", "album_type_distribution",
         "artist_summary", "avg_album_popularity_by_year", "avg_popularity", "explicit_percent_by_genre",
         "explicit_vs_clean", "genre_popularity", "label_performance", "longest_tracks", "one_hit_wonders",
         "short_popular_tracks", "top_artist_by_followers", "top_artist_by_popularity",
         "top_artists_followers_and_popularity", "top_tracks", "top_tracks_by_day", "track_length_trend",
         "null_check_rows", "repeated_keys", "latest_track_stats", "snapshot_tracks_by_check"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", MARTS)
def test_mart_matches_sql(spark, name, folder):
    source = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, source)
    sql = getattr(jobs, f"{name.upper()}_SQL")
    assert_same_rows(df, sql, source)


def test_top_artist_by_popularity_is_ordered(spark, sf_small):
    pops = [r[0] for r in jobs.top_artist_by_popularity(spark, sf_small).select("artist_popularity").collect()]
    nonnull = [p for p in pops if p is not None]
    assert nonnull == sorted(nonnull, reverse=True)
    assert pops[len(nonnull):] == [None] * (len(pops) - len(nonnull))


def test_rank_ties_share_and_leave_gaps(spark):
    from millrace.operators.ranking import rank_by_histogram
    rows = spark.createDataFrame([(2020, "a", 90), (2020, "b", 90), (2020, "c", 80), (2020, "d", None),
                                  (2020, "e", None), (2021, "f", 10)],
                                 "release_year long, track_id string, track_popularity long")
    got = {r.track_id: r["rank"] for r in rank_by_histogram(rows, ["release_year"], "track_popularity").collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 4, "f": 1}


def test_explicit_percent_boundaries(spark):
    from millrace.plans import music
    rows = spark.createDataFrame(
        [("g5", True)] * 5 + [("g6", True)] * 2 + [("g6", None)] * 4 + [(None, False)] * 6,
        "genre_0 string, explicit boolean")
    got = {r.genre: (r.total_tracks, r.explicit_tracks, r.explicit_percentage)
           for r in music.explicit_percent_by_genre(rows).collect()}
    assert got == {"g6": (6, 2, 33.33), "Unknown": (6, 0, 0.0)}


def test_track_snapshot_one_open_version(spark, sf_small):
    h = jobs.snapshot_tracks_by_check(spark, sf_small)
    assert h.where(F.col("valid_to").isNull()).groupBy("track_id").count().where("count > 1").count() == 0
    closed = h.where(F.col("valid_to").isNotNull()).count()
    assert closed >= 0 and h.count() > 0


def test_check_report_counts_planted_faults(spark, sf_small):
    from millrace.operators import quality
    report = {r.check_name: r for r in jobs.music_check_report(spark, sf_small).collect()}
    assert len(report) == len(quality.MUSIC_CHECKS) == 57
    # the raw tables repeat track and artist ids, and some albums lack a label
    assert report["unique_tracks_track_id"].status == "fail"
    assert report["not_null_albums_release_date"].failures == 0


def test_build_music_marts_reports_every_check(spark, sf_small):
    report = jobs.build_music_marts(spark, sf_small).collect()
    assert len(report) == 57


def test_marts_that_pass_extend_the_popularity_history(spark, tmp_path):
    import datetime as dt

    from millrace.operators.history_store import HistoryStore
    from millrace.operators.table_store import TableStore
    store, day = TableStore(spark, str(tmp_path)), dt.datetime(2024, 6, 1)
    albums = spark.createDataFrame(
        [("t1", "Song", 1, 60000, 60.0, "a1", "Album", "album", 1, day, "Label", 50, "r1", "Artist", day.date())],
        "track_id string, track_name string, track_number long, duration_ms long, duration_sec double, album_id string, "
        "album_name string, album_type string, total_tracks long, release_date timestamp, label string, "
        "album_popularity long, artist_id string, artist_0 string, ingestion_date date")
    artists = spark.createDataFrame(
        [("r1", "Artist", 70, 20000, "pop", None, None, None, None, day.date())],
        "artist_id string, name string, artist_popularity long, followers long, genre_0 string, genre_1 string, "
        "genre_2 string, genre_3 string, genre_4 string, ingestion_date date")

    def run(popularity, run_date):
        tracks = spark.createDataFrame([("t1", p, True, run_date) for p in popularity],
                                       "track_id string, track_popularity long, explicit boolean, ingestion_date date")
        report = jobs.build_marts(store, albums, tracks, artists, run_date)
        history = HistoryStore(store, "top_tracks_snapshot", "track_id").read(None)
        return report.where("status <> 'pass'").count(), sorted(
            (r.track_popularity, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.collect())

    assert run([80], dt.date(2024, 6, 1)) == (0, [(80, 1, None)])
    assert run([81], dt.date(2024, 6, 2)) == (0, [(80, 1, 2), (81, 2, None)])
    assert run([82, 83], dt.date(2024, 6, 3)) == (1, [(80, 1, 2), (81, 2, None)])
