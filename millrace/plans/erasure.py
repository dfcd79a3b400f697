"""Erasing users who stayed away from the stored session tables.

What is to go is written down before any table changes: the users, the sessions
that only they had, and the number of rows at the start.  Every table is then
replaced by its rows without them, which may be done twice without harm.  A run
that dies midway leaves the list behind, and the next run finishes it first.
New rows should be loaded only after that.
"""

from __future__ import annotations

import datetime as dt
import json
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.table_store import TableStore
from millrace.plans.sessions import session_summary

log = logging.getLogger(__name__)

CHANNELS, TIMES, SUMMARY = TABLES = ("session_channels", "session_times", "session_summary")
USERS, SESSIONS = "_erased_users", "_erased_sessions"


def inactive_users(summary: DataFrame, before: dt.datetime) -> DataFrame:
    """Users whose last session began before a time; users without any known time are not among them."""
    last = summary.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.max("ts").alias("last"))
    return last.where(F.col("last") < F.lit(before.isoformat(" ")).cast("timestamp_ntz")).select("user_id")


def plan_erasure(store: TableStore, before: dt.datetime) -> None:
    """Write down who and what is to go.  The list of users is written last and starts the erasure."""
    users = inactive_users(store.read(SUMMARY), before)
    marked = store.read(CHANNELS).join(users.withColumn("gone", F.lit(True)), "user_id", "left")
    # A session goes when all rows that name it belong to erased users.
    sessions = (marked.where(F.col("session_id").isNotNull()).groupBy("session_id")
                .agg(F.every(F.coalesce("gone", F.lit(False))).alias("gone")).where("gone").select("session_id"))
    store.replace(SESSIONS, sessions)
    store.replace(USERS, users, note=json.dumps({name: store.read(name).count() for name in TABLES}))


def erase_inactive_users(store: TableStore, before: dt.datetime) -> DataFrame:
    """Erase users without a session since ``before``; returns the rows of each table before and after.

    ``store`` holds ``session_channels``, ``session_times`` and ``session_summary``.
    Table versions that this store object wrote are removed once they are replaced.
    Versions left by earlier runs still hold the erased rows; they are logged by
    path, for whoever owns the folder to remove.
    """
    if not (store.exists(USERS) and store.note(USERS)):
        plan_erasure(store, before)
    counts = json.loads(store.note(USERS))
    users, sessions = store.read(USERS), store.read(SESSIONS)
    store.replace(CHANNELS, store.read(CHANNELS).join(users, "user_id", "left_anti").select(*store.read(CHANNELS).columns))
    store.replace(TIMES, store.read(TIMES).join(sessions, "session_id", "left_anti").select(*store.read(TIMES).columns))
    store.replace(SUMMARY, session_summary(store.read(CHANNELS), store.read(TIMES)))
    after = {name: store.read(name).count() for name in TABLES}
    # An empty list without a note ends the erasure, and the list itself names erased users no longer.
    store.replace(SESSIONS, sessions.limit(0))
    store.replace(USERS, users.limit(0))
    for name in (*TABLES, USERS, SESSIONS):
        store.drop_replaced(name)
        *earlier, _ = store.version_paths(name).values()
        if earlier:
            log.warning("these versions of %s still hold erased rows: %s", name, ", ".join(earlier))
    return store.spark.createDataFrame(
        [(name, counts[name], counts[name] - after[name], after[name]) for name in TABLES],
        "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")
