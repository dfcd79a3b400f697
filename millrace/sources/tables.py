"""Scan landed tables (one Parquet dataset per table name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``source_dir``.

    Parquet keeps filters and column choices of later steps at the scan
    (``PushedFilters`` and a pruned ``ReadSchema`` in the plan).
    """
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
