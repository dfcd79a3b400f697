"""Zero-based row positions in a global order, without a global window.

A window with no partition key sends every row to one task.  Instead the
rows are range-partitioned and sorted by the order keys, numbered within
their partition, and shifted by the row counts of the partitions before
them (one small aggregate of one row per partition).  The ordered rows are
checkpointed to the shared checkpoint folder first, so both passes see the
same partitioning even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import checkpoint_root


def assign_positions(df: DataFrame, order: Sequence[Column | str], position_col: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``position`` = 0, 1, 2, ... following ``order`` (give a unique
    last key so the order is total)."""
    checkpoint_root(df.sparkSession)
    # Without a fixed count AQE may merge small neighbouring range partitions,
    # which keeps them in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = (ranged.sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(position_col, (F.col("_off") + local).cast("long"))
            .drop("_pid", "_mid", "_off"))
