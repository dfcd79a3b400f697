"""Session activity that past records answer: users over any days, and what was known on a past day."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.table_store import TableStore
from millrace.plans.sessions import file_day

# Base-2 logarithm of a sketch's registers: 16 KB at most, estimates within about 1%.
SKETCH_SIZE = 14


# ---- active users over ranges of days ----------------------------------------------

def daily_users(summary: DataFrame) -> DataFrame:
    """``(day, users)``: a mergeable sketch of the distinct users of every day."""
    rows = summary.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy(F.col("ts").cast("date").alias("day")).agg(
        F.hll_sketch_agg("user_id", F.lit(SKETCH_SIZE)).alias("users"))


def record_days(store: TableStore, summary: DataFrame, table: str = "daily_users") -> DataFrame:
    """Add the users of new session rows to the stored records; returns the records.

    Earlier sessions are not read.  Late rows of a recorded day give it a second
    record, and counting a user twice changes nothing, so rows may come again.
    """
    store.append(table, daily_users(summary))
    return store.read(table)


def active_users_between(records: DataFrame, first: dt.date, last: dt.date) -> int:
    """Estimated number of distinct users from day ``first`` to day ``last``."""
    users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return records.where(F.col("day").between(F.lit(first), F.lit(last))).agg(users).first()[0] or 0


def rolling_active_users(records: DataFrame, windows: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """``(day, window_days, active_users)``: estimated users of the days up to each recorded day."""
    sizes = F.explode(F.array(*[F.lit(w).cast("long") for w in windows])).alias("window_days")
    ends = records.select(F.col("day").alias("end")).distinct()
    reached = records.select("day", "users", sizes).withColumn(
        "end", F.explode(F.sequence("day", F.date_add("day", (F.col("window_days") - 1).cast("int")))))
    return (reached.join(ends, "end").groupBy(F.col("end").alias("day"), "window_days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users")))


# ---- sessions as known on a past day ------------------------------------------------

def session_versions(channels: DataFrame, times: DataFrame, last: dt.date) -> DataFrame:
    """``(session_id, ts, user_id, known_from, known_until)``: what was known of a session, and when.

    A pair of rows is known from the day both have landed.  The greatest pair by
    time and user counts until a greater one lands; ``known_until`` is that day, or
    null.  Rows whose file name has no day are left out.
    """
    c = channels.select("session_id", "user_id", file_day().alias("landed"))
    t = times.where(F.col("ts").isNotNull()).select("session_id", "ts", file_day().alias("timed"))
    pairs = (c.join(t, "session_id").where(F.col("landed").isNotNull() & F.col("timed").isNotNull())
             .withColumn("known_from", F.greatest("landed", "timed")).where(F.col("known_from") <= F.lit(last)))
    daily = pairs.groupBy("session_id", "known_from").agg(F.max(F.struct("ts", "user_id")).alias("row"))
    in_order = Window.partitionBy("session_id").orderBy("known_from")
    best = F.max("row").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    risen = daily.withColumn("best", best).where(F.col("best").isNull() | (F.col("row") > F.col("best")))
    return risen.select("session_id", "row.ts", "row.user_id", "known_from",
                        F.lead("known_from").over(in_order).alias("known_until"))


def sessions_as_known(versions: DataFrame, day: dt.date) -> DataFrame:
    """The sessions known at the end of a past day."""
    return versions.where((F.col("known_from") <= F.lit(day)) & (F.col("known_until").isNull() | (F.col("known_until") > F.lit(day))))


def known_by_day(versions: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """``(known_on, session_day, sessions, active_users)`` for every day from ``first`` to ``last``.

    Versions become changes (a session comes to a day, or leaves it), which add up
    over the days.  A user is active on a day while they have a session there, so
    only the first to come and the last to leave change the number of users.
    """
    came = F.struct(F.greatest("known_from", F.lit(first)).alias("known_on"), F.lit(1).alias("change"))
    left = F.struct(F.greatest("known_until", F.lit(first)).alias("known_on"), F.lit(-1).alias("change"))
    changes = (versions.select(F.col("ts").cast("date").alias("session_day"), "user_id",
                               F.explode(F.when(F.col("known_until").isNull(), F.array(came)).otherwise(F.array(came, left))).alias("c"))
               .groupBy("session_day", "user_id", "c.known_on").agg(F.sum("c.change").alias("sessions")))
    # Sessions a user has on a session day after each day that changed them.
    held = F.sum("sessions").over(Window.partitionBy("session_day", "user_id").orderBy("known_on"))
    before = F.col("held") - F.col("sessions")
    users = F.when(F.col("user_id").isNull(), 0).otherwise((F.col("held") > 0).cast("int") - (before > 0).cast("int"))
    totals = (changes.withColumn("held", held).groupBy("session_day", "known_on")
              .agg(F.sum("sessions").alias("sessions"), F.sum(users).alias("active_users")))
    in_order = Window.partitionBy("session_day").orderBy("known_on")
    running = totals.select(
        "session_day", F.col("known_on").alias("since"), F.lead("known_on").over(in_order).alias("until"),
        *[F.sum(c).over(in_order).cast("long").alias(c) for c in ("sessions", "active_users")])
    until = F.coalesce(F.date_sub("until", 1), F.lit(last))
    return (running.where((F.col("sessions") > 0) & (F.col("since") <= F.lit(last)))
            .select(F.explode(F.sequence("since", F.least(until, F.lit(last)))).alias("known_on"),
                    "session_day", "sessions", "active_users"))
