"""How users move between channels, from one session to their next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hours_between(earlier: str, later: str) -> Column:
    """Hours from one timestamp without time zone to another, whatever the session's time zone."""
    gap = f"({later} - {earlier})"
    return F.expr(f"extract(DAY FROM {gap}) * 24D + extract(HOUR FROM {gap}) + extract(MINUTE FROM {gap}) / 60D"
                  f" + extract(SECOND FROM {gap}) / 3600D")


def next_sessions(sessions: DataFrame) -> DataFrame:
    """``(user_id, origin, target)``: every session of a user with the one that follows it.

    ``sessions`` has ``user_id`` and ``visit``, a struct that sorts by time.  A busy
    user's sessions are put in order hour by hour, so no task receives them all; then
    the last session of an hour leads to the first of the user's next active hour.
    """
    hourly = sessions.withColumn("hour", F.substring(F.col("visit.ts").cast("string"), 1, 13))
    following = F.lead("visit").over(Window.partitionBy("user_id", "hour").orderBy("visit"))
    inside = hourly.select("user_id", F.col("visit").alias("origin"), following.alias("target"))
    ends = hourly.groupBy("user_id", "hour").agg(F.min("visit").alias("first"), F.max("visit").alias("origin"))
    first_later = F.lead("first").over(Window.partitionBy("user_id").orderBy("first"))
    across = ends.select("user_id", "origin", first_later.alias("target"))
    return inside.unionByName(across).where(F.col("target").isNotNull())


def channel_paths(summary: DataFrame) -> DataFrame:
    """Moves between channels: ``from_channel``, ``to_channel``, ``moves``, ``users``, ``share``, ``mean_hours``.

    Channels count without case and outer spaces, and a missing one is a channel of
    its own.  Of a repeated session the latest row counts.  ``share`` is the part of
    all moves from ``from_channel``.
    """
    rows = summary.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).select(
        "session_id", F.struct("ts", F.lower(F.trim("channel")).alias("channel"), "user_id").alias("row"))
    sessions = rows.groupBy("session_id").agg(F.max("row").alias("row")).select(
        "row.user_id", F.struct("row.ts", "session_id", "row.channel").alias("visit"))
    moves = next_sessions(sessions).select(
        "user_id", F.col("origin.channel").alias("from_channel"), F.col("target.channel").alias("to_channel"),
        hours_between("origin.ts", "target.ts").alias("hours"))
    # One row a user and path first, so distinct users are counted without sending every move.
    paths = (moves.groupBy("from_channel", "to_channel", "user_id")
             .agg(F.count(F.lit(1)).alias("moves"), F.sum("hours").alias("hours"))
             .groupBy("from_channel", "to_channel")
             .agg(F.sum("moves").alias("moves"), F.count(F.lit(1)).alias("users"), F.sum("hours").alias("hours")))
    return paths.select("from_channel", "to_channel", "moves", "users",
                        (F.col("moves") / F.sum("moves").over(Window.partitionBy("from_channel"))).alias("share"),
                        (F.col("hours") / F.col("moves")).alias("mean_hours"))
