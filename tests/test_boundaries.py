"""Threshold and edge rows built in the test: which side of each limit a row falls on."""

from __future__ import annotations

import datetime as dt

from millrace.plans import articles, music

T = dt.datetime(2020, 5, 1)


def _albums(spark, rows):
    cols = ", ".join(f"{c} {t}" for c, t in [
        ("track_id", "string"), ("track_name", "string"), ("track_number", "bigint"), ("duration_ms", "bigint"),
        ("duration_sec", "double"), ("album_id", "string"), ("album_name", "string"), ("album_type", "string"),
        ("total_tracks", "bigint"), ("release_date", "timestamp_ntz"), ("label", "string"),
        ("album_popularity", "bigint"), ("artist_id", "string"), ("artist_0", "string")])
    full = [(tid, tid, 1, int(sec * 1000), sec, "al", "al", "album", 1, T, "l", 50, "ar", "n") for tid, sec in rows]
    return spark.createDataFrame(full, cols)


def test_followers_and_popularity_thresholds(spark):
    artists = spark.createDataFrame([("a", "A", 50, 10000, None, None, None, None, None),
                                     ("b", "B", 50, 10001, None, None, None, None, None)],
                                    "artist_id string, name string, artist_popularity bigint, followers bigint, "
                                    "genre_0 string, genre_1 string, genre_2 string, genre_3 string, genre_4 string")
    assert [r.artist_id for r in music.artist_summary(artists).collect()] == ["b"]
    albums = _albums(spark, [("t1", 100.0), ("t2", 100.0)])
    tracks = spark.createDataFrame([("t1", 80, True), ("t2", 79, False)],
                                   "track_id string, track_popularity bigint, explicit boolean")
    assert [r.track_id for r in music.top_tracks(albums, tracks).collect()] == ["t1"]


def test_duration_limits_exclude_the_boundary(spark):
    albums = _albums(spark, [("s", 89.999), ("e", 90.0), ("m", 599.9), ("x", 600.0)])
    tracks = spark.createDataFrame([(t, 10, False) for t in "semx"],
                                   "track_id string, track_popularity bigint, explicit boolean")
    assert [r.track_name for r in music.short_popular_tracks(tracks, albums).collect()] == ["s"]
    trend = music.track_length_trend(albums).collect()[0]
    assert abs(trend.avg_duration_sec - (89.999 + 90.0 + 599.9) / 3) < 1e-9


def test_title_without_subtitle_keeps_the_space(spark):
    listed = spark.createDataFrame([(1, "a", None), (2, None, "b"), (3, None, None)],
                                   "line_no bigint, title string, subtitle string")
    got = {r.line_no: r.text for r in articles.prepare_articles(listed).collect()}
    assert got == {1: "a ", 2: " b", 3: " "}


def test_longest_tracks_ties_by_track_id(spark):
    albums = _albums(spark, [(f"t{i:02d}", 300.0) for i in range(12, 0, -1)])
    got = [r.track_name for r in music.longest_tracks(albums).collect()]
    assert got == [f"t{i:02d}" for i in range(1, 11)]


def test_materialize_kinds(spark, tmp_path):
    from millrace.operators.table_store import TableStore, materialize
    df = spark.range(3).withColumnRenamed("id", "n")
    store = TableStore(spark, str(tmp_path))
    assert materialize(df, "t", "table", store).count() == 3 and store.versions("t") == [1]
    assert materialize(df, "v_models", "view").count() == 3 and spark.table("v_models").count() == 3
    assert materialize(df, "e", "ephemeral") is df


def test_failed_write_leaves_live_version(spark, tmp_path):
    import os

    import pytest
    from pyspark.sql import functions as F

    from millrace.operators.table_store import TableStore
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(2))
    failing = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("bad row")))
                                    .alias("id"))
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert store.versions("t") == [1] and store.read("t").count() == 2
    assert len([n for n in os.listdir(tmp_path / "t") if not n.startswith(".")]) == 1


def test_unmarked_version_is_invisible_and_replaced_ones_can_go(spark, tmp_path):
    from millrace.operators.table_store import TableStore
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(2))
    spark.range(9).write.parquet(str(tmp_path / "t" / "v000002-interrupted"))
    assert store.versions("t") == [1] and store.read("t").count() == 2
    store.replace("t", spark.range(3))
    TableStore(spark, str(tmp_path)).drop_replaced("t")  # wrote nothing, removes nothing
    assert store.versions("t") == [1, 2]
    store.drop_replaced("t")
    assert store.versions("t") == [2] and store.read("t").count() == 3
