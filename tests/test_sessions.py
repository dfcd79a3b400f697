"""Session models against the same results in SQL, and the history rules on built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from millrace.jobs import sessions as jobs
from millrace.operators import snapshots
from millrace.plans import sessions
from tests.conftest import data_root
from tests.oracle import assert_same_rows

WITH_SQL = ["stage_session_channels", "stage_session_times", "session_summary", "monthly_active_users",
            "session_unique_check", "session_not_null_check", "session_version_ids", "primary_key_check",
            "quarantine_session_rows", "channel_mix_by_month", "weekly_user_retention",
            "snapshot_sessions_by_timestamp"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_session_result_matches_sql(spark, name, folder):
    source = os.path.join(data_root(), folder)
    assert_same_rows(getattr(jobs, name)(spark, source), getattr(jobs, f"{name.upper()}_SQL"), source)


def test_approx_monthly_active_users_within_bound(spark, sf_small):
    exact = {r.month: r for r in jobs.monthly_active_users(spark, sf_small).collect()}
    approx = {r.month: r for r in jobs.approx_monthly_active_users(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for m, r in exact.items():
        assert abs(approx[m].active_users - r.active_users) <= 0.05 * r.active_users
        assert abs(approx[m].sessions - r.sessions) <= 0.05 * r.sessions


def test_primary_key_check_on_empty_input(spark):
    from millrace.operators.quality import most_frequent_key
    r = most_frequent_key(spark.createDataFrame([], "session_id string"), "session_id").first()
    assert (r.session_id, r.n_records, r.passed) == (None, 0, True)


def test_primary_key_counts_null_as_a_key(spark):
    from millrace.operators.quality import PrimaryKeyError, assert_primary_key, repeated_values
    df = spark.createDataFrame([("a",), (None,), (None,)], "k string")
    assert repeated_values(df, "k").count() == 0
    with pytest.raises(PrimaryKeyError):
        assert_primary_key(df, "k")


def _hist(spark, rows):
    return spark.createDataFrame(rows, "user_id long, session_id string, channel string, ts timestamp_ntz")


T = dt.datetime


def test_snapshot_by_timestamp_rules(spark):
    first = _hist(spark, [(1, "s1", "a", T(2024, 1, 1)), (2, "s2", "b", T(2024, 1, 1)),
                          (3, "s3", "c", T(2024, 1, 1))])
    h1 = snapshots.snapshot_by_timestamp(snapshots.empty_history(first), first, "session_id", "ts", T(2024, 1, 2))
    # s1 later ts -> new version; s2 same ts, new channel -> nothing; s3 gone -> closed at run_ts
    second = _hist(spark, [(1, "s1", "a", T(2024, 1, 5)), (2, "s2", "z", T(2024, 1, 1))])
    h2 = snapshots.snapshot_by_timestamp(h1, second, "session_id", "ts", T(2024, 1, 6)).collect()
    got = sorted((r.session_id, r.channel, r.valid_from, r.valid_to) for r in h2)
    assert got == [("s1", "a", T(2024, 1, 1), T(2024, 1, 5)), ("s1", "a", T(2024, 1, 5), None),
                   ("s2", "b", T(2024, 1, 1), None), ("s3", "c", T(2024, 1, 1), T(2024, 1, 6))]
    # a rerun with the same source changes nothing
    again = snapshots.snapshot_by_timestamp(spark.createDataFrame(h2, h1.schema), second, "session_id", "ts",
                                            T(2024, 1, 6)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, h2))


def test_snapshot_by_check_ignores_other_columns(spark):
    src1 = spark.createDataFrame([("t1", 10, True), ("t2", 20, False), ("t3", None, False)],
                                 "track_id string, track_popularity long, explicit boolean")
    h1 = snapshots.snapshot_by_check(snapshots.empty_history(src1), src1, "track_id", ["track_popularity"],
                                     T(2024, 1, 1))
    src2 = spark.createDataFrame([("t1", 11, True), ("t2", 20, True), ("t3", None, True)], src1.schema)
    h2 = snapshots.snapshot_by_check(h1, src2, "track_id", ["track_popularity"], T(2024, 2, 1)).collect()
    got = sorted((r.track_id, r.track_popularity, r.explicit, r.valid_from, r.valid_to) for r in h2)
    assert got == [("t1", 10, True, T(2024, 1, 1), T(2024, 2, 1)), ("t1", 11, True, T(2024, 2, 1), None),
                   ("t2", 20, False, T(2024, 1, 1), None), ("t3", None, False, T(2024, 1, 1), None)]


def test_one_pass_replay_equals_run_by_run(spark):
    # Landed rows over five days, with late partners, rising and repeated timestamps.
    ch = spark.createDataFrame([
        (1, "s1", "a", "c/20240301.csv"), (1, "s1", "b", "c/20240303.csv"), (2, "s2", "x", "c/20240302.csv"),
        (3, "s3", None, "c/20240304.csv"), (4, "s4", "q", "c/20240301.csv"), (5, "s5", "e", "c/20240305.csv")],
        "user_id long, session_id string, channel string, src_file string")
    tm = spark.createDataFrame([
        ("s1", T(2024, 3, 1, 8), "t/20240301.csv"), ("s1", T(2024, 3, 3, 9), "t/20240303.csv"),
        ("s2", T(2024, 3, 2, 1), "t/20240304.csv"), ("s3", None, "t/20240304.csv"),
        ("s3", T(2024, 3, 4, 2), "t/20240305.csv"), ("s4", T(2024, 3, 1, 5), "t/20240301.csv"),
        ("s4", T(2024, 3, 1, 5), "t/20240302.csv"), ("s5", T(2024, 3, 5, 1), "t/20240305.csv")],
        "session_id string, ts timestamp_ntz, src_file string")
    days = [dt.date(2024, 3, d) for d in range(1, 6)]
    hist = snapshots.empty_history(sessions.snapshot_source(ch, tm, days[0]))
    for d in days:
        hist = spark.createDataFrame(
            sessions.snapshot_run(hist, ch, tm, d, dt.datetime.combine(d, dt.time()) + dt.timedelta(days=1))
            .collect(), hist.schema)
    one_pass = sessions.replayed_history(ch, tm, days[0], days[-1]).select(*hist.columns)
    assert sorted(map(tuple, one_pass.collect())) == sorted(map(tuple, hist.collect()))


def test_publish_keeps_live_table_on_repeated_key(spark, tmp_path):
    from millrace.operators.quality import PrimaryKeyError
    from millrace.operators.table_store import TableStore
    store = TableStore(spark, str(tmp_path))
    good = _hist(spark, [(1, "s1", "a", T(2024, 1, 1))])
    jobs.publish_summary(store, good)
    bad = _hist(spark, [(1, "s1", "a", T(2024, 1, 1)), (2, "s1", "b", T(2024, 1, 2))])
    with pytest.raises(PrimaryKeyError):
        jobs.publish_summary(store, bad)
    assert [tuple(r) for r in store.read("session_summary").collect()] == [(1, "s1", "a", T(2024, 1, 1))]
    assert store.versions("session_summary") == [1]


def test_history_jobs_keep_one_open_version(spark, sf_small):
    for job in (jobs.snapshot_sessions_by_timestamp, jobs.replay_session_history):
        h = job(spark, sf_small)
        assert h.where(F.col("valid_to").isNull()).groupBy("session_id").count().where("count > 1").count() == 0
        assert h.where(F.col("valid_to") < F.col("valid_from")).count() == 0


def test_split_history_equals_full_merges(spark, sf_small, tmp_path):
    from millrace.operators.history_store import HistoryStore
    from millrace.operators.table_store import TableStore
    from millrace.sources.tables import read_source
    ch, tm = read_source(spark, sf_small, "session_channels"), read_source(spark, sf_small, "session_times")
    runs = [(dt.date(2024, 3, 20), T(2024, 3, 21)), (dt.date(2024, 4, 15), T(2024, 4, 16)),
            (dt.date(2024, 6, 12), T(2024, 6, 13))]
    empty = snapshots.empty_history(sessions.snapshot_source(ch, tm, runs[0][0]))
    full = empty
    for cutoff, run_ts in runs:
        full = spark.createDataFrame(sessions.snapshot_run(full, ch, tm, cutoff, run_ts).collect(), empty.schema)
    split = HistoryStore(TableStore(spark, str(tmp_path)), "h", "session_id")
    for cutoff, run_ts in runs:
        split.apply(lambda cur, c=cutoff, r=run_ts: sessions.snapshot_run(cur, ch, tm, c, r), empty)
    assert sorted(map(tuple, split.read(empty).collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


def test_check_snapshot_rerun_changes_nothing(spark):
    src = spark.createDataFrame([("t1", 10, True), ("t2", None, False)],
                                "track_id string, track_popularity long, explicit boolean")
    h1 = snapshots.snapshot_by_check(snapshots.empty_history(src), src, "track_id", ["track_popularity"],
                                     T(2024, 1, 1))
    h1 = spark.createDataFrame(h1.collect(), h1.schema)
    again = snapshots.snapshot_by_check(h1, src, "track_id", ["track_popularity"], T(2024, 2, 1)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, h1.collect()), key=str)


def test_most_frequent_key_ties_to_smallest(spark):
    from millrace.operators.quality import most_frequent_key
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",)], "session_id string")
    r = most_frequent_key(df, "session_id").first()
    assert (r.session_id, r.n_records, r.passed) == ("a", 2, False)


def test_history_grows_over_runs_that_pass_only(spark, tmp_path):
    from millrace.operators.history_store import HistoryStore
    from millrace.operators.table_store import TableStore
    store = TableStore(spark, str(tmp_path))

    def run(day, ids, times):
        channels = spark.createDataFrame([(1, s, "a") for s in ids], "user_id long, session_id string, channel string")
        report = sessions.build_history(
            store, channels, spark.createDataFrame(times, "session_id string, ts timestamp_ntz"), day)
        history = HistoryStore(store, "session_history", "session_id").read(None)
        return {r.status for r in report.collect()}, sorted(
            ((r.session_id, r.updated_at, r.valid_from, r.valid_to) for r in history.collect()), key=str)

    jan, feb, mar, apr = (T(2024, m, 1) for m in (1, 2, 3, 4))
    assert run(T(2024, 1, 2), ["s", "t"], [("s", jan), ("t", jan)]) == (
        {"pass"}, [("s", jan, jan, None), ("t", jan, jan, None)])
    closed = [("s", jan, jan, None), ("t", jan, jan, feb)]
    assert run(feb, ["s"], [("s", jan)]) == ({"pass"}, closed)
    # a repeated session id fails its test and leaves the history alone
    assert run(mar, ["s", "s"], [("s", mar)]) == ({"pass", "fail"}, closed)
    # the session comes back with its old time: it opens at its last close
    assert run(apr, ["s", "t"], [("s", jan), ("t", jan)]) == (
        {"pass"}, [("s", jan, jan, None), ("t", jan, jan, feb), ("t", jan, feb, None)])


def test_returning_key_in_a_whole_history_opens_at_its_last_close(spark):
    src = _hist(spark, [(1, "s", "a", T(2024, 1, 1))])
    history = snapshots.empty_history(src)
    for source, run_ts in ((src, T(2024, 1, 2)), (src.limit(0), T(2024, 2, 1)), (src, T(2024, 3, 1))):
        merged = snapshots.snapshot_by_timestamp(history, source, "session_id", "ts", run_ts)
        history = spark.createDataFrame(merged.collect(), history.schema)
    assert sorted(((r.valid_from, r.valid_to) for r in history.collect()), key=str) == [
        (T(2024, 1, 1), T(2024, 2, 1)), (T(2024, 2, 1), None)]


def test_quarantine_loads_only_passing_rows(spark, sf_small, tmp_path):
    from millrace.operators.table_store import TableStore
    from millrace.sources.tables import read_source
    store = TableStore(spark, str(tmp_path))
    rejected = jobs.quarantine_session_rows(spark, sf_small, store).count()
    loaded = store.read("user_session_channel")
    assert rejected > 0 and loaded.where("user_id IS NULL OR length(session_id) > 32").isEmpty()
    assert loaded.count() + rejected == read_source(spark, sf_small, "session_channels").count()
