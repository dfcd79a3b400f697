"""Results answered from records that are kept between loads, against the same results from all rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.jobs import articles, sessions

from millrace.operators.table_store import TableStore
from millrace.plans import activity, mart_maintenance, music, prices
from millrace.sources.tables import read_source
from tests.conftest import data_root
from tests.oracle import _close, _key, _norm, assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("jobs,name", [(sessions, "daily_sessions_as_known"), (articles, "search_articles_by_words")])
def test_result_matches_sql(spark, jobs, name, folder):
    source = os.path.join(data_root(), folder)
    assert assert_same_rows(getattr(jobs, name)(spark, source), getattr(jobs, f"{name.upper()}_SQL"), source)


def test_sessions_known_on_a_day(spark):
    channels = spark.createDataFrame([(1, "a", "x/20240301.csv"), (2, "a", "x/20240305.csv"), (None, "b", "x/20240301.csv")],
                                     "user_id long, session_id string, src_file string")
    times = spark.createDataFrame([("a", dt.datetime(2024, 3, 1, 5), "y/20240302.csv"), ("b", None, "y/20240301.csv"),
                                   ("b", dt.datetime(2024, 3, 1), "y/20240304.csv")],
                                  "session_id string, ts timestamp_ntz, src_file string")
    versions = activity.session_versions(channels, times, dt.date(2024, 3, 31))
    known = {day: {(r.session_id, r.user_id) for r in activity.sessions_as_known(versions, dt.date(2024, 3, day)).collect()}
             for day in (1, 2, 4, 5)}
    assert known == {1: set(), 2: {("a", 1)}, 4: {("a", 1), ("b", None)}, 5: {("a", 2), ("b", None)}}


def test_users_of_any_range_of_days(spark, sf_small, tmp_path):
    summary = sessions.session_summary(spark, sf_small).persist()
    exact = {}
    for row in summary.where("ts IS NOT NULL AND user_id IS NOT NULL").selectExpr("date(ts) AS day", "user_id").distinct().collect():
        exact.setdefault(row.day, set()).add(row.user_id)

    def between(first, last):
        return len(set().union(*[users for day, users in exact.items() if first <= day <= last]))

    # Two loads that overlap in a week.
    store, cut = TableStore(spark, str(tmp_path)), dt.datetime(2024, 4, 10)
    activity.record_days(store, summary.where(F.col("ts") < F.lit(str(cut)).cast("timestamp_ntz")))
    records = activity.record_days(store, summary.where(
        F.col("ts") >= F.lit(str(cut - dt.timedelta(days=7))).cast("timestamp_ntz")))
    found = activity.rolling_active_users(records).collect()
    assert len(found) == 3 * len(exact)
    for row in found:
        want = between(row.day - dt.timedelta(days=row.window_days - 1), row.day)
        assert abs(row.active_users - want) <= 0.05 * want
    first, last = dt.date(2024, 3, 20), dt.date(2024, 5, 2)
    assert abs(activity.active_users_between(records, first, last) - between(first, last)) <= 0.05 * between(first, last)


def same_rows(found, want):
    columns = want.columns
    found, want = (sorted((tuple(map(_norm, r)) for r in df.select(*columns).collect()), key=_key) for df in (found, want))
    return len(found) == len(want) and all(_close(a, b) for a, b in zip(found, want))


def test_marts_after_each_load_equal_a_rebuild(spark, sf_small, tmp_path):
    raw = {name: read_source(spark, sf_small, name) for name in ("album_tracks", "track_stats", "artist_profiles")}
    keys = {"album_tracks": "track_id", "track_stats": "track_id", "artist_profiles": "artist_id"}
    # By track, so that albums grow over several loads.
    part = {name: F.pmod(F.xxhash64(F.lit(name), keys[name]), F.lit(3)) for name in raw}
    store = TableStore(spark, str(tmp_path))
    for load in range(3):
        new = [raw[name].where(part[name] == load) for name in raw]
        assert mart_maintenance.absorb_load(store, f"load {load}", *new)
        assert not mart_maintenance.absorb_load(store, f"load {load}", *new)
        if load == 1:
            continue
        albums, tracks, artists = (stage(raw[name].where(part[name] <= load)) for name, stage in zip(
            raw, (music.stage_albums, music.stage_tracks, music.stage_artists)))
        pairs = tracks.join(albums, "track_id").persist()
        want = {
            **{name: getattr(music, name)(albums) for name in (
                "album_overview", "album_type_distribution", "avg_album_popularity_by_year", "label_performance",
                "one_hit_wonders", "track_length_trend")},
            **{name: getattr(music, name)(pairs) for name in ("avg_popularity", "explicit_vs_clean")},
            **{name: getattr(music, name)(pairs.join(artists, "artist_id")) for name in (
                "explicit_percent_by_genre", "top_artists_followers_and_popularity")},
            "genre_popularity": music.genre_popularity(artists)}
        for name, rebuilt in want.items():
            assert same_rows(mart_maintenance.read_mart(store, name), rebuilt), (load, name)


def weekly_by_hand(points, ahead):
    """Smoothing one setting after the other in plain numbers."""
    best = None
    for a, b, g in product((0.3, 0.6, 0.9), (0, 0.1), (0.1, 0.3)):
        level, slope, season, missed = points[0][1], 0, [0] * 7, 0
        for day, y in points[1:]:
            e = y - (level + slope + season[day.weekday()])
            level, slope = level + slope + a * e, slope + a * b * e
            season[day.weekday()] += g * e
            missed += e * e
        if best is None or missed < best[0]:
            best = missed, [level + (k + 1) * slope + season[day.weekday()] for k, day in enumerate(ahead)]
    return best[1]


def test_weekly_forecasts(spark, tmp_path):
    days = [d for d in (dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(150)) if d.weekday() < 5]
    pattern = [8, 0, 1, 0, -8]
    series = {"weekly": [(d, 100 + 0.1 * k + pattern[d.weekday()] + math.sin(k)) for k, d in enumerate(days)],
              "line": [(d, 50 + 2.0 * k) for k, d in enumerate(days)], "short": [(d, 1.0) for d in days[:29]]}
    closes = spark.createDataFrame([(s, d, y) for s, points in series.items() for d, y in points],
                                   "stock_symbol string, date date, close double")
    store = TableStore(spark, str(tmp_path))
    found = {}
    for row in prices.forecast_weekly(store, closes).orderBy("date").collect():
        found.setdefault(row.stock_symbol, []).append(row)
    assert {s: rows[0].method for s, rows in found.items()} == {"weekly": "weekly", "line": "drift"}
    assert [r.stock_symbol for r in store.read("skipped_seasonal_series").collect()] == ["short"]
    ahead = [d for d in (days[-1] + dt.timedelta(days=k) for k in range(1, 12)) if d.weekday() < 5][:7]
    assert [r.date for r in found["weekly"]] == [r.date for r in found["line"]] == ahead
    assert np.allclose([r.forecast for r in found["weekly"]], weekly_by_hand(series["weekly"], ahead))
    assert np.allclose([r.forecast for r in found["line"]], [50 + 2.0 * (len(days) + k) for k in range(7)])
    held = weekly_by_hand(series["weekly"][:-7], days[-7:])
    error = np.mean([abs(y - h) for (_, y), h in zip(series["weekly"][-7:], held)])
    assert math.isclose(found["weekly"][0].weekly_mae, error) and error < found["weekly"][0].drift_mae
