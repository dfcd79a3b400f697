"""Type-2 history (slowly changing dimension) as DataFrame merges.

A history table holds the source columns plus ``scd_id``, ``updated_at``,
``valid_from`` and ``valid_to``; a NULL ``valid_to`` marks the open version.
Each run merges one source (one row per key) into the history with a full
outer join of the *open* versions and the source, shuffled on the key;
closed versions pass through untouched, so the shuffle carries only the
current state, not the whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.hashing import scd_id

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def ntz_literal(value) -> Column:
    """A wall-clock ``timestamp_ntz`` literal that does not depend on the
    session time zone (built from its text)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def empty_history(source: DataFrame) -> DataFrame:
    """An empty history with the columns of ``source``."""
    return source.limit(0).select(
        *source.columns, F.lit(None).cast("string").alias("scd_id"),
        *[F.lit(None).cast("timestamp_ntz").alias(c) for c in HISTORY_COLUMNS[1:]])


def unique_source(source: DataFrame, key: str) -> DataFrame:
    """Source rows whose key occurs once; a repeated key takes no part in the run.

    Counting is a partial aggregate, so a hot repeated key cannot overload a task.
    """
    cols = [c for c in source.columns if c != key]
    agg = source.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct(*cols)).alias("_r"))
    return agg.where(F.col("_n") == 1).select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def open_after_last_close(versions: DataFrame, closed: DataFrame, key: str) -> DataFrame:
    """``versions`` with no open version starting before its key's last close in ``closed``.

    Only a key that left the source and came back with an old timestamp is moved.
    """
    closes = closed.groupBy(key).agg(F.max("valid_to").alias("_closed"))
    start = F.when(F.col("valid_to").isNull(), F.greatest("valid_from", "_closed")).otherwise(F.col("valid_from"))
    return versions.join(closes, key, "left").withColumn("valid_from", start).select(*versions.columns)


def _merge(history: DataFrame, source: DataFrame, key: str, changed: Column, new_ts: Column,
           close_at: Column, run_ts: Column, invalidate_hard_deletes: bool) -> DataFrame:
    cols = source.columns
    data = [c for c in cols if c != key]
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    s = source.select(F.col(key), *[F.col(c).alias(f"_s_{c}") for c in data], F.lit(True).alias("_in_s"))
    o = open_.select(F.col(key), *[F.col(c).alias(f"_o_{c}") for c in data + HISTORY_COLUMNS],
                     F.lit(True).alias("_in_o"))
    j = o.join(s, key, "full_outer")
    in_s, in_o = F.col("_in_s").isNotNull(), F.col("_in_o").isNotNull()

    def old(valid_to: Column) -> Column:
        return F.struct(*[F.col(key if c == key else f"_o_{c}").alias(c) for c in cols],
                        F.col("_o_scd_id").alias("scd_id"), F.col("_o_updated_at").alias("updated_at"),
                        F.col("_o_valid_from").alias("valid_from"), valid_to.cast("timestamp_ntz").alias("valid_to"))

    fresh = F.struct(*[F.col(key if c == key else f"_s_{c}").alias(c) for c in cols],
                     scd_id(F.col(key), new_ts).alias("scd_id"),
                     new_ts.cast("timestamp_ntz").alias("updated_at"),
                     F.greatest(new_ts.cast("timestamp_ntz"), F.col("_o_valid_from")).alias("valid_from"),
                     F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    keep = old(F.col("_o_valid_to"))
    gone = old(F.greatest(run_ts, F.col("_o_valid_from"))) if invalidate_hard_deletes else keep
    versions = (F.when(in_o & in_s & changed, F.array(old(F.greatest(close_at, F.col("_o_valid_from"))), fresh))
                .when(in_o & in_s, F.array(keep))
                .when(in_o, F.array(gone))
                .otherwise(F.array(fresh)))
    merged = open_after_last_close(j.select(F.explode(versions).alias("v")).select("v.*"), closed, key)
    return closed.select(*merged.columns).unionByName(merged)


def snapshot_by_timestamp(history: DataFrame, source: DataFrame, key: str, updated_at: str,
                          run_ts, invalidate_hard_deletes: bool = True) -> DataFrame:
    """Merge ``source`` (unique, non-NULL keys) into ``history`` by timestamp.

    A key whose ``updated_at`` is later than its open version's closes that
    version at the new time and opens a new one; any other difference changes
    nothing.  A new key opens a version at its own time, a returning one no
    earlier than its last close.  With ``invalidate_hard_deletes`` an open key
    missing from the source is closed at ``run_ts`` (never before it opened).
    """
    ts = F.col(f"_s_{updated_at}")
    changed = ts > F.col("_o_updated_at")
    return _merge(history, source, key, changed, ts, ts, ntz_literal(run_ts), invalidate_hard_deletes)


def snapshot_by_check(history: DataFrame, source: DataFrame, key: str, check_cols: Sequence[str],
                      run_ts, invalidate_hard_deletes: bool = False) -> DataFrame:
    """Merge ``source`` into ``history`` comparing ``check_cols`` null-safely.

    A change in any check column closes the open version at ``run_ts`` and
    opens a new one at ``run_ts``; changes in other columns do nothing.
    """
    run = ntz_literal(run_ts)
    same = F.lit(True)
    for c in check_cols:
        same = same & F.col(f"_s_{c}").eqNullSafe(F.col(f"_o_{c}"))
    changed = ~same
    return _merge(history, source, key, changed, run, run, run, invalidate_hard_deletes)


def history_from_run_states(states: DataFrame, key: str, run_col: str, ts_col: str,
                            data_cols: Sequence[str]) -> DataFrame:
    """Type-2 history of many timestamp-strategy runs computed in one pass.

    ``states`` holds, per key and run, the source row a run would see that is
    newest among rows first visible in that run.  When every run's source
    includes all rows of earlier runs (the landed files only accumulate), a
    key gets a new version exactly in the runs where its greatest timestamp
    rose, and each version closes when the next opens.  This equals applying
    :func:`snapshot_by_timestamp` run after run, with one shuffle instead of
    one merge per run; a window per key spans at most one row per run.
    """
    by_run = Window.partitionBy(key).orderBy(run_col)
    before = by_run.rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.col("_prev_max")
    opened = (states.withColumn("_prev_max", F.max(ts_col).over(before))
              .where(prev_max.isNull() | (F.col(ts_col) > prev_max)))
    nxt = F.lead(ts_col).over(Window.partitionBy(key).orderBy(run_col))
    return opened.select(*data_cols, scd_id(F.col(key), F.col(ts_col)).alias("scd_id"),
                         F.col(ts_col).alias("updated_at"), F.col(ts_col).alias("valid_from"),
                         nxt.alias("valid_to"))
