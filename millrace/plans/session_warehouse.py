"""The daily session build over tables that live from run to run.

Each day has a run: it loads the files that landed, joins the summary of the last
three days, tests that no session is repeated, publishes the summary and extends
the type-2 history.  A failed test leaves summary and history as they were.

:func:`run_days` does the runs of any number of unfinished days in one pass over the
data, so catching up on a quarter takes about as long as one day.  All it writes
becomes visible with one small table, ``runs``, written last: one row per finished
day with its test result and the versions of the other tables that belong to it.  A
run that dies before that is simply done again, and a finished day is skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.hashing import scd_id
from millrace.operators.table_store import TableStore
from millrace.plans.sessions import SUMMARY_COLUMNS, file_day

RUNS, SUMMARY, OPEN, CLOSED = "runs", "session_summary", "session_history_open", "session_history_closed"
RAW = {"session_channels": ["user_id", "session_id", "channel"], "session_times": ["session_id", "ts"]}
HISTORY_SCHEMA = ("user_id bigint, session_id string, channel string, ts timestamp_ntz, scd_id string, "
                  "updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz")
# A summary covers the channel files of its day and of the days before it, this many in all.
FILE_DAYS = 3
# On these days of a month the summary keeps every pair of rows, so repeats can fail its test.
UNREDUCED_DAYS = (7, 14, 21, 28)


def finished_runs(store: TableStore) -> DataFrame | None:
    return store.read(RUNS) if store.exists(RUNS) else None


def _version(store: TableStore, name: str) -> int | None:
    """The version of a table that belongs to the finished runs, if any."""
    runs = finished_runs(store)
    return None if runs is None else runs.agg(F.max(name)).first()[0]


def load_new_files(store: TableStore, name: str, landed: DataFrame, last: dt.date) -> int:
    """Add the rows of files that landed by ``last`` and were not loaded yet; returns the table's new version."""
    rows = landed.select(*RAW[name], "src_file").where(file_day() <= F.lit(last))
    version = _version(store, name)
    if version is None:
        return store.replace(name, rows)
    loaded = store.read(name, version).select("src_file").distinct()
    return store.append(name, rows.join(loaded, "src_file", "left_anti").select(*rows.columns), version)


def daily_summaries(channels: DataFrame, times: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(day, session_id, newest, pairs)``: each session in the summary of every day.

    A pair of rows is in the summaries from the day both have landed until the
    channel row's file is too old.  ``newest`` is the greatest pair by time, channel
    and user, ``pairs`` their number.
    """
    c = channels.select("user_id", "session_id", "channel", file_day().alias("landed")).where(
        F.col("landed") > F.lit(first - dt.timedelta(days=FILE_DAYS)))
    t = times.where(F.col("ts").isNotNull()).select("session_id", "ts", file_day().alias("timed"))
    start = F.greatest("landed", "timed", F.lit(first))
    end = F.least(F.date_add("landed", FILE_DAYS - 1), F.lit(last))
    return (c.join(t, "session_id").where(start <= end)
            .withColumn("day", F.explode(F.sequence(start, end)))
            .groupBy("day", "session_id")
            .agg(F.max(F.struct("ts", "channel", "user_id")).alias("newest"), F.count(F.lit(1)).alias("pairs")))


def merge_days(states: DataFrame, opened: DataFrame, closed: DataFrame, run_times: list[dt.datetime]) -> DataFrame:
    """History versions after several runs: those open before, and those the runs opened.

    ``states`` holds the sessions of each run, numbered from 1 in the order of
    ``run_times``.  Sessions open before the first run take part as run 0.  Within
    consecutive runs, a session gets a version whenever its time rises.  A version
    closes when the next one opens, or at the time of the first run without the session.
    """
    spark = states.sparkSession
    nothing = F.lit(None).cast("timestamp_ntz")
    seen = states.select("run", *SUMMARY_COLUMNS, nothing.alias("since")).unionByName(
        opened.select(F.lit(0).alias("run"), *SUMMARY_COLUMNS, F.col("valid_from").alias("since")))
    session, stretch = Window.partitionBy("session_id"), Window.partitionBy("session_id", "stretch")
    in_order, before = stretch.orderBy("run"), stretch.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    # Runs minus their rank is the same number all through an unbroken stretch of runs.
    seen = (seen.withColumn("stretch", F.col("run") - F.row_number().over(session.orderBy("run")))
            .withColumn("last_run", F.max("run").over(stretch)).withColumn("reached", F.max("ts").over(before))
            .where(F.col("reached").isNull() | (F.col("ts") > F.col("reached"))))
    gone = spark.createDataFrame([(k, str(time)) for k, time in enumerate(run_times)], "last_run int, missed string")
    closes = F.coalesce(F.lead("ts").over(in_order), F.col("missed").cast("timestamp_ntz"))
    versions = (seen.join(F.broadcast(gone), "last_run", "left").withColumn("closes", closes)
                .join(closed.groupBy("session_id").agg(F.max("valid_to").alias("closed")), "session_id", "left"))
    earlier = session.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce("since", "ts")
    # No version begins before the one before it has closed.
    valid_from = F.greatest(begins, "closed", F.max(F.greatest("closes", begins)).over(earlier))
    versions = versions.withColumn("valid_from", valid_from)
    return versions.select(*SUMMARY_COLUMNS, scd_id(F.col("session_id"), F.col("ts")).alias("scd_id"),
                           F.col("ts").alias("updated_at"), "valid_from",
                           F.when(F.col("closes").isNotNull(), F.greatest("closes", "valid_from")).alias("valid_to"))


def run_days(store: TableStore, session_channels: DataFrame, session_times: DataFrame, first: dt.date,
             last: dt.date) -> list[dt.date]:
    """Do the runs of all unfinished days from ``first`` to ``last``; returns those days."""
    runs = finished_runs(store)
    if runs is not None:
        first = max(first, runs.agg(F.max("day")).first()[0] + dt.timedelta(days=1))
    days = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    if not days:
        return []
    landed = {"session_channels": session_channels, "session_times": session_times}
    versions = {name: load_new_files(store, name, rows, last) for name, rows in landed.items()}
    channels, times = (store.read(name, versions[name]) for name in RAW)
    store.replace("_daily_summaries", daily_summaries(channels, times, first, last))
    summaries = store.read("_daily_summaries")
    repeated = {row["day"]: row["n"] for row in summaries.where(F.dayofmonth("day").isin(*UNREDUCED_DAYS))
                .groupBy("day").agg(F.count_if(F.col("pairs") > 1).alias("n")).collect()}
    passed = [day for day in days if not repeated.get(day)]

    if passed:
        numbers = store.spark.createDataFrame([(day, k + 1) for k, day in enumerate(passed)], "day date, run int")
        states = summaries.join(F.broadcast(numbers), "day").select("run", "session_id", "newest.*")
        versions[SUMMARY] = store.replace(SUMMARY, states.where(F.col("run") == len(passed)).select(*SUMMARY_COLUMNS))
        opened, closed = _version(store, OPEN), _version(store, CLOSED)
        none = store.spark.createDataFrame([], HISTORY_SCHEMA)
        store.replace("_merged_history", merge_days(
            states, store.read(OPEN, opened) if opened else none, store.read(CLOSED, closed) if closed else none,
            [dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1) for day in passed]))
        merged = store.read("_merged_history")
        done = merged.where(F.col("valid_to").isNotNull())
        versions[OPEN] = store.replace(OPEN, merged.where(F.col("valid_to").isNull()))
        versions[CLOSED] = store.append(CLOSED, done, closed) if closed else store.replace(CLOSED, done)
    results = store.spark.createDataFrame(
        [(day, repeated.get(day, 0), day in passed) for day in days], "day date, repeated_sessions long, passed boolean")
    results = results.select("*", *[F.lit(versions.get(name)).cast("int").alias(name)
                                    for name in (*RAW, SUMMARY, OPEN, CLOSED)])
    store.append(RUNS, results.coalesce(1))
    return days


def session_history(store: TableStore) -> DataFrame:
    """All history versions after the last finished run; none before the first run that passed."""
    opened = _version(store, OPEN)
    if not opened:
        return store.spark.createDataFrame([], HISTORY_SCHEMA)
    return store.read(CLOSED, _version(store, CLOSED)).unionByName(store.read(OPEN, opened))
