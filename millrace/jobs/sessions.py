"""Web-session results as ``(spark, source_dir)`` jobs.

They read the landed ``session_channels`` and ``session_times`` rows.  Jobs
that publish or keep history write versioned tables under a fresh folder of
the session's checkpoint root and return what the tables hold afterwards.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import quality, snapshots
from millrace.operators.history_store import HistoryStore
from millrace.operators.table_store import TableStore
from millrace.plans import activity, channel_paths as paths, erasure, session_warehouse, sessions
from millrace.session import work_dir
from millrace.sources import files
from millrace.sources.tables import read_source
from millrace.streaming import file_loads, session_join

log = logging.getLogger(__name__)

# Snapshot runs: the first run's cutoff, the last run's cutoff and run time.
FIRST_RUN_CUTOFF = dt.date(2024, 4, 15)
SECOND_RUN_CUTOFF = dt.date(2024, 6, 12)
SECOND_RUN_TS = dt.datetime(2024, 6, 13)
REPLAY_FIRST_CUTOFF = dt.date(2024, 3, 1)
REPLAY_LAST_CUTOFF = dt.date(2024, 6, 12)
# Users without a session since then are erased.
KEEP_ACTIVE_SINCE = dt.datetime(2024, 4, 1)


def _channels(spark, source_dir):
    return read_source(spark, source_dir, "session_channels")


def _times(spark, source_dir):
    return read_source(spark, source_dir, "session_times")


def _summary(spark, source_dir):
    return sessions.session_summary(_channels(spark, source_dir), _times(spark, source_dir))


def stage_session_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.stage_session_channels(_channels(spark, source_dir))


def stage_session_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.stage_session_times(_times(spark, source_dir))


STAGE_SESSION_CHANNELS_SQL = "SELECT user_id, session_id, channel FROM session_channels"
STAGE_SESSION_TIMES_SQL = "SELECT session_id, ts FROM session_times"


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return _summary(spark, source_dir)


SESSION_SUMMARY_SQL = """
SELECT c.user_id, c.session_id, c.channel, t.ts
FROM session_channels c JOIN session_times t ON c.session_id = t.session_id
"""


def monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.monthly_active_users(_summary(spark, source_dir))


MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('month', ts) AS DATE) AS month,
       count(DISTINCT user_id) AS active_users, count(DISTINCT session_id) AS sessions
FROM ({SESSION_SUMMARY_SQL}) s
WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
"""


def approx_monthly_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.approx_monthly_active_users(_summary(spark, source_dir))


def weekly_user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.weekly_user_retention(_summary(spark, source_dir))


WEEKLY_USER_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', ts) AS DATE) AS week FROM ({SESSION_SUMMARY_SQL}) s
           WHERE ts IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT user_id, min(week) AS cohort_week FROM a GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST(datediff('day', c.cohort_week, a.week) // 7 AS BIGINT) AS weeks_since,
       count(*) AS active_users, n.cohort_size, count(*) / n.cohort_size AS retention
FROM a JOIN c ON a.user_id = c.user_id JOIN n ON n.cohort_week = c.cohort_week
GROUP BY c.cohort_week, weeks_since, n.cohort_size
"""


def session_unique_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.repeated_values(_summary(spark, source_dir), "session_id")


SESSION_UNIQUE_CHECK_SQL = f"""
SELECT session_id AS unique_field, count(*) AS n_records FROM ({SESSION_SUMMARY_SQL}) s
WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
"""


def session_not_null_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.null_rows(_summary(spark, source_dir), "session_id")


SESSION_NOT_NULL_CHECK_SQL = f"SELECT * FROM ({SESSION_SUMMARY_SQL}) s WHERE session_id IS NULL"


def session_version_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return sessions.session_version_ids(_summary(spark, source_dir))


SESSION_VERSION_IDS_SQL = f"""
SELECT session_id, ts,
       md5(coalesce(session_id, '') || '|' || coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S.%f'), '')) AS scd_id
FROM ({SESSION_SUMMARY_SQL}) s
"""


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most frequent session id of the summary; a repeated one is also logged as an error.

    :func:`publish_summary` raises on the same condition.
    """
    store = TableStore(spark, work_dir(spark, "session-key"))
    store.replace("key_report", quality.most_frequent_key(_summary(spark, source_dir), "session_id"))
    report = store.read("key_report")
    found = report.first()
    if not found["passed"]:
        log.error("session_id is no primary key: %s has %d rows", found["session_id"], found["n_records"])
    return report


PRIMARY_KEY_CHECK_SQL = f"""
WITH c AS (SELECT session_id, count(*) AS n FROM ({SESSION_SUMMARY_SQL}) s GROUP BY session_id),
best AS (SELECT session_id, n FROM c ORDER BY n DESC, session_id ASC NULLS FIRST LIMIT 1)
SELECT b.session_id, coalesce(b.n, 0) AS n_records, coalesce(b.n, 0) <= 1 AS passed
FROM (SELECT 1 AS one) o LEFT JOIN best b ON true
"""


def quarantine_session_rows(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the landed rows that keep the column rules; return the quarantined rest.

    Writes the tables ``user_session_channel`` and ``session_quarantine``.
    """
    store = store or TableStore(spark, work_dir(spark, "session-quarantine"))
    passing, rejected = quality.split_by_rules(_channels(spark, source_dir), sessions.CHANNEL_RULES)
    store.replace("session_quarantine", rejected.select("user_id", "session_id", "channel", "src_file", "reason"))
    store.replace("user_session_channel", passing)
    return store.read("session_quarantine")


QUARANTINE_SESSION_ROWS_SQL = """
SELECT user_id, session_id, channel, src_file,
       CASE WHEN user_id IS NULL THEN 'user_id null'
            WHEN session_id IS NULL THEN 'session_id null'
            WHEN length(session_id) > 32 THEN 'session_id too long'
            ELSE 'channel too long' END AS reason
FROM session_channels
WHERE user_id IS NULL OR session_id IS NULL OR length(session_id) > 32 OR coalesce(length(channel), 0) > 32
"""


def snapshot_sessions_by_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two snapshot runs of the session summary; each run rewrites only the
    open versions and appends the versions it closed."""
    channels, times = _channels(spark, source_dir), _times(spark, source_dir)
    history = HistoryStore(TableStore(spark, work_dir(spark, "session-history")), "session_history", "session_id")
    empty = snapshots.empty_history(sessions.snapshot_source(channels, times, FIRST_RUN_CUTOFF))
    first_ts = dt.datetime.combine(FIRST_RUN_CUTOFF, dt.time()) + dt.timedelta(days=1)
    for cutoff, run_ts in ((FIRST_RUN_CUTOFF, first_ts), (SECOND_RUN_CUTOFF, SECOND_RUN_TS)):
        history.apply(lambda current, c=cutoff, r=run_ts: sessions.snapshot_run(current, channels, times, c, r),
                      empty)
    return history.read(empty)


def _source_sql(cutoff: dt.date) -> str:
    day = "CAST(try_strptime(regexp_extract(src_file, '(\\d{8})', 1), '%Y%m%d') AS DATE)"
    return f"""SELECT user_id, session_id, channel, ts FROM (
  SELECT c.user_id, c.session_id, c.channel, t.ts,
         row_number() OVER (PARTITION BY c.session_id
                            ORDER BY t.ts DESC NULLS LAST, c.channel DESC NULLS LAST, c.user_id DESC NULLS LAST) AS rn
  FROM session_channels c JOIN session_times t ON c.session_id = t.session_id
  WHERE {day.replace('src_file', 'c.src_file')} <= DATE '{cutoff}'
    AND {day.replace('src_file', 't.src_file')} <= DATE '{cutoff}' AND t.ts IS NOT NULL) WHERE rn = 1"""


def _scd_sql(ts: str) -> str:
    return f"md5(session_id || '|' || strftime({ts}, '%Y-%m-%d %H:%M:%S.%f'))"


SNAPSHOT_SESSIONS_BY_TIMESTAMP_SQL = f"""
WITH s1 AS ({_source_sql(FIRST_RUN_CUTOFF)}), s2 AS ({_source_sql(SECOND_RUN_CUTOFF)})
SELECT h.user_id, h.session_id, h.channel, h.ts, {_scd_sql('h.ts').replace('session_id', 'h.session_id')} AS scd_id,
       h.ts AS updated_at, h.ts AS valid_from,
       CASE WHEN s2.session_id IS NULL THEN greatest(TIMESTAMP '{SECOND_RUN_TS}', h.ts)
            WHEN s2.ts > h.ts THEN s2.ts END AS valid_to
FROM s1 h LEFT JOIN s2 ON h.session_id = s2.session_id
UNION ALL
SELECT s2.user_id, s2.session_id, s2.channel, s2.ts, {_scd_sql('s2.ts').replace('session_id', 's2.session_id')},
       s2.ts, s2.ts, CAST(NULL AS TIMESTAMP)
FROM s2 LEFT JOIN s1 h ON h.session_id = s2.session_id
WHERE h.session_id IS NULL OR s2.ts > h.ts
"""


def replay_session_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """History after one snapshot run per landing day, March 1 to June 12."""
    return sessions.replayed_history(_channels(spark, source_dir), _times(spark, source_dir),
                                     REPLAY_FIRST_CUTOFF, REPLAY_LAST_CUTOFF)


def publish_session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the summary only if session_id is a primary key; return the live table.

    A failed check leaves the live table as it was (here: newly created and
    empty), and the error is logged with the repeated key.
    """
    store = TableStore(spark, work_dir(spark, "session-summary"))
    summary = _summary(spark, source_dir)
    store.ensure("session_summary", summary.schema)
    try:
        publish_summary(store, summary)
    except quality.PrimaryKeyError as err:
        log.warning("session summary not published: %s", err)
    return store.read("session_summary")


def publish_summary(store: TableStore, summary: DataFrame) -> int:
    """Write the candidate, check its key, then swap it in; raises on a repeated key."""
    return store.replace("session_summary", summary,
                         check=lambda written: quality.assert_primary_key(written, "session_id"))


def build_session_history(spark: SparkSession, source_dir: str, run_ts: dt.datetime = SECOND_RUN_TS,
                          store: TableStore | None = None) -> DataFrame:
    """Build the models, test the summary and snapshot it only if every test passes.

    Returns the test report.  Pass the same ``store`` on every run to keep the
    history growing; without one the run starts from empty tables.
    """
    store = store or TableStore(spark, work_dir(spark, "session-build"))
    return sessions.build_history(store, _channels(spark, source_dir), _times(spark, source_dir), run_ts)


def run_session_warehouse(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                          first: dt.date = REPLAY_FIRST_CUTOFF, last: dt.date = REPLAY_LAST_CUTOFF) -> DataFrame:
    """Do the daily builds of all unfinished days on the tables in ``store``; returns the history.

    Pass the same ``store`` every day to keep the warehouse growing; a finished day is skipped.
    """
    store = store or TableStore(spark, work_dir(spark, "session-warehouse"))
    session_warehouse.run_days(store, _channels(spark, source_dir), _times(spark, source_dir), first, last)
    return session_warehouse.session_history(store)


# ---- landed files and streams --------------------------------------------------

CHANNEL_FILE_SCHEMA = "user_id bigint, session_id string, channel string"
CHANNEL_LAYOUT = file_loads.FileLayout(
    columns=[("user_id", "bigint"), ("session_id", "string"), ("channel", "string")],
    defaults={"channel": "direct"}, rules=sessions.CHANNEL_RULES)
TIME_LAYOUT = file_loads.FileLayout(columns=[("session_id", "string"), ("ts", "timestamp_ntz")],
                                    rules=sessions.TIMESTAMP_RULES)
CHANNEL_DIR, TIME_DIR = "user_session_channel", "session_timestamp"


def read_session_csv(spark: SparkSession, staging_root: str) -> DataFrame:
    """Staged channel CSV files read with the declared schema."""
    return files.read_staged_csv(spark, f"{staging_root}/{CHANNEL_DIR}", CHANNEL_FILE_SCHEMA)


def count_landed_lines(spark: SparkSession, staging_root: str) -> DataFrame:
    """Physical lines per staged file, header included."""
    return files.count_lines(spark, staging_root)


def load_session_files(spark: SparkSession, staging_root: str, out_dir: str | None = None) -> DataFrame:
    """Load staged channel and timestamp files into the raw tables, once each.

    Rejected rows go to the quarantine tables with file and reason; loaded
    files and their line counts are recorded.  Running again with the same
    ``out_dir`` loads only files that landed since.  Returns the raw channel
    table.
    """
    out = out_dir or work_dir(spark, "session-load")
    for layout, folder, table in ((CHANNEL_LAYOUT, CHANNEL_DIR, "user_session_channel"),
                                  (TIME_LAYOUT, TIME_DIR, "session_timestamp")):
        file_loads.create_table(spark, f"{out}/{table}", layout)
        file_loads.load_new_files(spark, f"{staging_root}/{folder}", staging_root, layout, out,
                                  f"{out}/_checkpoints/{table}", table)
    return file_loads.read_loaded(spark, f"{out}/user_session_channel", CHANNEL_FILE_SCHEMA)


def copy_new_session_files(spark: SparkSession, staging_root: str, out_dir: str | None = None) -> DataFrame:
    """Copy newly staged channel files into the raw table, each file once."""
    out = out_dir or work_dir(spark, "session-copy")
    file_loads.copy_new_files(spark, f"{staging_root}/{CHANNEL_DIR}", staging_root, CHANNEL_LAYOUT,
                              f"{out}/user_session_channel", f"{out}/_checkpoints/copy")
    return file_loads.read_loaded(spark, f"{out}/user_session_channel", CHANNEL_FILE_SCHEMA + ", src_file string")


def stream_session_summary(spark: SparkSession, channels_path: str, times_path: str,
                           out_dir: str | None = None) -> DataFrame:
    """The session summary after pairing all files landed so far; a rerun on
    the same ``out_dir`` only takes new files."""
    out = out_dir or work_dir(spark, "session-stream")
    session_join.run_summary_stream(spark, channels_path, times_path, f"{out}/session_summary",
                                    f"{out}/_checkpoints/summary")
    return session_join.read_summary(spark, f"{out}/session_summary")


def channel_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct sessions per calendar month and channel, channels trimmed and
    lower-cased (``' Email '`` and ``email`` are one channel, NULL its own)."""
    return sessions.channel_mix(_summary(spark, source_dir))


CHANNEL_MIX_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, lower(trim(channel)) AS channel,
       count(DISTINCT session_id) AS sessions
FROM ({SESSION_SUMMARY_SQL}) s WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def rolling_active_users(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Daily, weekly and four-weekly active users of every day, from one stored sketch a day."""
    store = store or TableStore(spark, work_dir(spark, "daily-users"))
    return activity.rolling_active_users(activity.record_days(store, _summary(spark, source_dir)))


def daily_sessions_as_known(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Sessions and active users of each day as they were known at the end of every landing day.

    The session versions are kept as table ``session_versions``.
    """
    store = store or TableStore(spark, work_dir(spark, "known-sessions"))
    store.replace("session_versions", activity.session_versions(
        _channels(spark, source_dir), _times(spark, source_dir), REPLAY_LAST_CUTOFF))
    return activity.known_by_day(store.read("session_versions"), REPLAY_FIRST_CUTOFF, REPLAY_LAST_CUTOFF)


_LANDED = "CAST(try_strptime(regexp_extract({}.src_file, '(\\d{{8}})', 1), '%Y%m%d') AS DATE)"
DAILY_SESSIONS_AS_KNOWN_SQL = f"""
WITH pairs AS (
  SELECT c.session_id, t.ts, c.user_id, greatest({_LANDED.format('c')}, {_LANDED.format('t')}) AS known
  FROM session_channels c JOIN session_times t ON c.session_id = t.session_id
  WHERE t.ts IS NOT NULL AND {_LANDED.format('c')} IS NOT NULL AND {_LANDED.format('t')} IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '{REPLAY_FIRST_CUTOFF}', TIMESTAMP '{REPLAY_LAST_CUTOFF}',
                                            INTERVAL 1 DAY)) AS DATE) AS known_on),
best AS (
  SELECT d.known_on, p.ts, p.user_id, row_number() OVER (PARTITION BY d.known_on, p.session_id
                                                         ORDER BY p.ts DESC, p.user_id DESC NULLS LAST) AS rn
  FROM days d JOIN pairs p ON p.known <= d.known_on)
SELECT known_on, CAST(ts AS DATE) AS session_day, count(*) AS sessions, count(DISTINCT user_id) AS active_users
FROM best WHERE rn = 1 GROUP BY 1, 2
"""


def channel_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often users go from one channel to another between a session and their next."""
    return paths.channel_paths(_summary(spark, source_dir))


CHANNEL_PATHS_SQL = f"""
WITH rows AS (
  SELECT session_id, user_id, ts, lower(trim(channel)) AS channel FROM ({SESSION_SUMMARY_SQL}) s
  WHERE ts IS NOT NULL AND user_id IS NOT NULL),
visits AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY session_id
                                                ORDER BY ts DESC, channel DESC NULLS LAST, user_id DESC) = 1),
steps AS (
  SELECT user_id, channel AS from_channel, ts, lead(channel) OVER w AS to_channel, lead(ts) OVER w AS next_ts
  FROM visits WINDOW w AS (PARTITION BY user_id ORDER BY ts, session_id))
SELECT from_channel, to_channel, count(*) AS moves, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share,
       avg(epoch_us(next_ts) - epoch_us(ts)) / 3600e6 AS mean_hours
FROM steps WHERE next_ts IS NOT NULL GROUP BY from_channel, to_channel
"""


def erase_inactive_users(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Erase users without a session since ``KEEP_ACTIVE_SINCE`` from all session tables; returns the row counts.

    Tables that ``store`` lacks are filled from the landed rows first.
    """
    store = store or TableStore(spark, work_dir(spark, "session-erasure"))
    channels, times = _channels(spark, source_dir), _times(spark, source_dir)
    tables = {erasure.CHANNELS: channels, erasure.TIMES: times, erasure.SUMMARY: sessions.session_summary(channels, times)}
    store.replace_all({name: rows for name, rows in tables.items() if not store.exists(name)})
    return erasure.erase_inactive_users(store, KEEP_ACTIVE_SINCE)


ERASE_INACTIVE_USERS_SQL = f"""
WITH summary AS ({SESSION_SUMMARY_SQL}),
gone AS (SELECT user_id FROM summary WHERE user_id IS NOT NULL GROUP BY user_id
         HAVING max(ts) < TIMESTAMP '{KEEP_ACTIVE_SINCE}'),
kept AS (SELECT * FROM session_channels c WHERE NOT EXISTS (SELECT 1 FROM gone g WHERE g.user_id = c.user_id)),
lost AS (SELECT session_id FROM session_channels c WHERE EXISTS (SELECT 1 FROM gone g WHERE g.user_id = c.user_id)
         EXCEPT SELECT session_id FROM kept),
timed AS (SELECT * FROM session_times t WHERE NOT EXISTS (SELECT 1 FROM lost l WHERE l.session_id = t.session_id)),
counts AS (
  SELECT 'session_channels' AS table_name, (SELECT count(*) FROM session_channels) AS rows_before,
         (SELECT count(*) FROM kept) AS rows_after
  UNION ALL SELECT 'session_times', (SELECT count(*) FROM session_times), (SELECT count(*) FROM timed)
  UNION ALL SELECT 'session_summary', (SELECT count(*) FROM summary),
                   (SELECT count(*) FROM kept k JOIN timed t ON k.session_id = t.session_id))
SELECT table_name, rows_before, rows_before - rows_after AS rows_deleted, rows_after FROM counts
"""
