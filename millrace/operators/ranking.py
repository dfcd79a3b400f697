"""Ordering operators: top-k and a rank that scales with skewed groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own k best rows
    and only those reach the final merge, so no full sort happens.  Give a
    unique key as the last sort column so ties resolve the same way every run.
    """
    return df.orderBy(*order).limit(k)


def rank_by_histogram(rows: DataFrame, group_cols: Sequence[str], value_col: str,
                      rank_col: str = "rank") -> DataFrame:
    """SQL ``RANK()`` of ``value_col`` descending (NULL last) within each group.

    ``rank = 1 + rows of the group with a higher value``.  A plain window
    would send each group to a single task (a release year can hold a large
    share of all rows).  Instead the rows are counted per (group, value) with
    map-side partial aggregation, the rank is a running sum over that small
    histogram, and it is joined back on (group, value).  AQE broadcasts the
    histogram when its measured size allows, so the big side is not shuffled.
    """
    counts = rows.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    higher = (Window.partitionBy(*group_cols)
              .orderBy(F.col(value_col).desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select(*[F.col(c).alias(f"_h_{c}") for c in group_cols],
                          F.col(value_col).alias(f"_h_{value_col}"),
                          (F.lit(1) + F.coalesce(F.sum("_n").over(higher), F.lit(0))).cast("long").alias(rank_col))
    cond = [rows[c].eqNullSafe(ranks[f"_h_{c}"]) for c in group_cols]
    cond.append(rows[value_col].eqNullSafe(ranks[f"_h_{value_col}"]))
    return rows.join(ranks, cond, "inner").select(*rows.columns, rank_col)
