"""Web-session models: staging, the joined summary, its checks and its history.

Landed rows carry the file they came from (``src_file``); its ``YYYYMMDD``
part is the day the row landed, which decides what each snapshot run sees.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.hashing import scd_id
from millrace.operators import quality, snapshots
from millrace.operators.history_store import HistoryStore
from millrace.operators.table_store import TableStore

# Column rules of the raw session-channel table.
CHANNEL_RULES = [
    quality.ColumnRule("user_id", not_null=True),
    quality.ColumnRule("session_id", not_null=True, max_length=32),
    quality.ColumnRule("channel", max_length=32),
]
# Column rules of the raw session-timestamp table.
TIMESTAMP_RULES = [quality.ColumnRule("session_id", not_null=True, max_length=32)]

SUMMARY_COLUMNS = ["user_id", "session_id", "channel", "ts"]


def file_day(src_file: Column | str = "src_file") -> Column:
    """The landing day named by the ``YYYYMMDD`` part of a file path."""
    c = F.col(src_file) if isinstance(src_file, str) else src_file
    return F.to_date(F.nullif(F.regexp_extract(c, r"(\d{8})", 1), F.lit("")), "yyyyMMdd")


def stage_session_channels(session_channels: DataFrame) -> DataFrame:
    return session_channels.select("user_id", "session_id", "channel")


def stage_session_times(session_times: DataFrame) -> DataFrame:
    return session_times.select("session_id", "ts")


def session_summary(channels: DataFrame, times: DataFrame) -> DataFrame:
    """Every (channel row, timestamp row) pair with equal session id.

    Both sides shuffle on session_id; ids are close to unique, so the join
    does not skew even though one user can own a large share of sessions.
    """
    return (stage_session_channels(channels).join(stage_session_times(times), "session_id")
            .select(*SUMMARY_COLUMNS))


def active_rows(summary: DataFrame) -> DataFrame:
    return (summary.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
            .withColumn("month", F.trunc(F.col("ts").cast("date"), "month")))


def monthly_active_users(summary: DataFrame) -> DataFrame:
    """Exact distinct users and sessions per calendar month of ``ts``."""
    return (active_rows(summary).groupBy("month")
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count_distinct("session_id").alias("sessions")))


def approx_monthly_active_users(summary: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and sessions per month.

    Sketches merge map-side, so the cost is one small shuffle of per-task
    sketches regardless of how many sessions a month or a user holds; with
    ``rsd`` = 1% the estimates stay well within 5%.
    """
    return (active_rows(summary).groupBy("month")
            .agg(F.approx_count_distinct("user_id", rsd).alias("active_users"),
                 F.approx_count_distinct("session_id", rsd).alias("sessions")))


def weekly_user_retention(summary: DataFrame) -> DataFrame:
    """Per week of first activity: how many of its users are active in each later week.

    Sessions are reduced to distinct (user, week) rows first, so a busy user
    weighs no more than their number of weeks.
    """
    weeks = active_rows(summary).select("user_id", F.trunc(F.col("ts").cast("date"), "week").alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("user_id"))
    counts = (weeks.withColumn("cohort_week", cohort)
              .groupBy("cohort_week", F.expr("CAST(datediff(week, cohort_week) DIV 7 AS BIGINT)").alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    size = F.max("active_users").over(Window.partitionBy("cohort_week"))  # everyone is active in the first week
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("active_users") / F.col("cohort_size")))


def session_version_ids(summary: DataFrame) -> DataFrame:
    return summary.select("session_id", "ts", scd_id("session_id", "ts").alias("scd_id"))


def summary_checks(summary: DataFrame) -> DataFrame:
    """The declared not_null and unique tests of the summary's session id,
    as ``(check_name, failures, status)``."""
    report = quality.run_checks({"session_summary": summary}, quality.SESSION_CHECKS)
    return report.select(F.col("test").alias("check_name"), "failures", "status")


# ---- history ---------------------------------------------------------------

def snapshot_source(channels: DataFrame, times: DataFrame, cutoff: dt.date | None = None) -> DataFrame:
    """What a snapshot run at ``cutoff`` sees: the summary of rows landed by
    that day (all rows when None), NULL ts dropped, one row per session - the
    greatest by (ts, channel, user_id), NULLs lowest (a partial max, so
    skew-safe)."""
    c, t = channels, times
    if cutoff is not None:
        c = channels.where(file_day() <= F.lit(cutoff))
        t = times.where(file_day() <= F.lit(cutoff))
    pairs = session_summary(c, t).where(F.col("ts").isNotNull())
    best = pairs.groupBy("session_id").agg(F.max(F.struct("ts", "channel", "user_id")).alias("m"))
    return best.select(F.col("m.user_id").alias("user_id"), "session_id",
                       F.col("m.channel").alias("channel"), F.col("m.ts").alias("ts"))


def snapshot_run(history: DataFrame, channels: DataFrame, times: DataFrame, cutoff: dt.date | None,
                 run_ts: dt.datetime) -> DataFrame:
    """One timestamp-strategy snapshot run that also closes vanished sessions."""
    source = snapshot_source(channels, times, cutoff)
    return snapshots.snapshot_by_timestamp(history, source, "session_id", "ts", run_ts,
                                           invalidate_hard_deletes=True)


def build_history(store: TableStore, channels: DataFrame, times: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One scheduled run over the tables kept in ``store``: build, test, snapshot.

    Writes the summary and its test report.  Only when every test passes, the
    tested summary is merged into the type-2 history ``session_history``;
    otherwise the history stays as it was.  Returns the report.
    """
    store.replace("session_summary", session_summary(channels, times))
    summary = store.read("session_summary")
    store.replace("session_checks", summary_checks(summary))
    report = store.read("session_checks")
    if report.where(F.col("status") != "pass").isEmpty():
        source = summary.where(F.col("ts").isNotNull())
        HistoryStore(store, "session_history", "session_id").apply(
            lambda current: snapshots.snapshot_by_timestamp(current, source, "session_id", "ts", run_ts),
            snapshots.empty_history(source))
    return report


def replayed_history(channels: DataFrame, times: DataFrame, first_cutoff: dt.date,
                     last_cutoff: dt.date) -> DataFrame:
    """History after one daily snapshot run per cutoff day, computed in one pass.

    A (channel, timestamp) pair first becomes visible in the run of the later
    of its two landing days (the first run sees everything landed by then).
    Landed files only accumulate, so no session ever leaves the source and a
    session gets a version in each run where its greatest ts rose; see
    :func:`millrace.operators.snapshots.history_from_run_states`.
    """
    c = channels.select("user_id", "session_id", "channel", file_day().alias("_cday"))
    t = times.select("session_id", "ts", file_day().alias("_tday"))
    run_day = F.greatest(F.col("_cday"), F.col("_tday"), F.lit(first_cutoff))
    pairs = (c.join(t, "session_id").where(F.col("ts").isNotNull())
             .withColumn("run_day", run_day)
             .where(F.col("run_day") <= F.lit(last_cutoff)))
    states = (pairs.groupBy("session_id", "run_day")
              .agg(F.max(F.struct("ts", "channel", "user_id")).alias("m"))
              .select("session_id", "run_day", F.col("m.ts").alias("ts"),
                      F.col("m.channel").alias("channel"), F.col("m.user_id").alias("user_id")))
    return snapshots.history_from_run_states(states, "session_id", "run_day", "ts", SUMMARY_COLUMNS)


def channel_mix(summary: DataFrame) -> DataFrame:
    """Distinct sessions per month of ``ts`` and normalized channel."""
    return (summary.where(F.col("ts").isNotNull())
            .groupBy(F.trunc(F.col("ts").cast("date"), "month").alias("month"),
                     F.lower(F.trim("channel")).alias("channel"))
            .agg(F.count_distinct("session_id").alias("sessions")))
