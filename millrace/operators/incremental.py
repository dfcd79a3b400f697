"""Incremental loading by high-water mark, and per-key retention."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def high_water_marks(stored: DataFrame, key: str = "stock_symbol", time: str = "date") -> DataFrame:
    """``(key, mark)``: each key's greatest stored time (a partial max)."""
    return stored.groupBy(key).agg(F.max(time).alias("mark"))


def rows_after_marks(incoming: DataFrame, marks: DataFrame, as_of: dt.date, key: str = "stock_symbol",
                     time: str = "date", backfill_days: int = 180) -> DataFrame:
    """Incoming rows an incremental load appends.

    A known key takes rows with ``mark < time <= as_of``; a key without stored
    rows takes ``as_of - backfill_days <= time <= as_of``.  Rows at or before the
    mark are late and dropped even when revised.  The marks have one row per
    key, so AQE broadcasts them when small; the ``time <= as_of`` bound is a
    literal and reaches the scan.
    """
    start = as_of - dt.timedelta(days=backfill_days)
    t = F.col(time)
    bounded = incoming.where(t <= F.lit(as_of))
    joined = bounded.join(marks, key, "left")
    keep = ((F.col("mark").isNotNull() & (t > F.col("mark")))
            | (F.col("mark").isNull() & (t >= F.lit(start))))
    return joined.where(keep).select(*incoming.columns)


def newest_times(df: DataFrame, n: int, key: str = "stock_symbol", time: str = "date") -> DataFrame:
    """``(key, time)`` pairs that survive keeping each key's newest ``n`` rows.

    A time survives when at most ``n`` of the key's rows are at that time or
    later, so repeated rows straddling the n-th position all go.  Rows are
    first counted per (key, time), so the window per key spans distinct
    times only, however many repeated rows a key has.
    """
    counts = df.groupBy(key, time).agg(F.count(F.lit(1)).alias("_n"))
    newer = Window.partitionBy(key).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (counts.withColumn("_c", F.sum("_n").over(newer))
            .where(F.col("_c") <= n).select(key, time))


def retain_latest(df: DataFrame, n: int = 180, key: str = "stock_symbol",
                  time: str = "date") -> tuple[DataFrame, DataFrame]:
    """``(surviving rows, deleted rows)`` of per-key retention to ``n`` rows,
    deleting by (key, time).  The surviving (key, time) set holds at most
    ``n`` rows per key, so it stays small next to the table."""
    keep = newest_times(df, n, key, time)
    return df.join(keep, [key, time], "left_semi"), df.join(keep, [key, time], "left_anti")


def rows_per_key(df: DataFrame, key: str = "stock_symbol", name: str = "rows") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
