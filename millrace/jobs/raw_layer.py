"""Checks of all raw tables before a build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.quality import check_raw_table
from millrace.sources.tables import read_source

# Declared keys, further required columns and greatest text lengths of each raw table.
RAW_TABLES = {
    "album_tracks": {"keys": ["track_id"]},
    "track_stats": {"keys": ["track_id"]},
    "artist_profiles": {"keys": ["artist_id"]},
    "price_history": {"keys": ["stock_symbol,date"]},
    "session_channels": {"keys": ["session_id"], "required": ["user_id"],
                         "max_lengths": {"session_id": 32, "channel": 32}},
    "session_times": {"keys": ["session_id"], "max_lengths": {"session_id": 32}},
}


def raw_layer_check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every declared check of the raw tables with its failures and whether to warn or stop."""
    return reduce(DataFrame.unionAll, [check_raw_table(read_source(spark, source_dir, name), name, **declared)
                                       for name, declared in RAW_TABLES.items()])


def _checks_sql() -> str:
    parts = []
    for table, declared in RAW_TABLES.items():
        for column in (*declared["keys"], *declared.get("required", [])):
            missing = " OR ".join(f"{c} IS NULL" for c in column.split(","))
            parts.append((table, column, "not_null", f"SELECT count(*) FROM {table} WHERE {missing}"))
        for column in declared["keys"]:
            present = " AND ".join(f"{c} IS NOT NULL" for c in column.split(","))
            parts.append((table, column, "unique", f"SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {present} "
                                                   f"GROUP BY {column} HAVING count(*) > 1)"))
        for column, length in declared.get("max_lengths", {}).items():
            parts.append((table, column, "max_length", f"SELECT count(*) FROM {table} WHERE length({column}) > {length}"))
    rows = " UNION ALL ".join(f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{k}' AS check_name, ({n}) AS failures"
                              for t, c, k, n in parts)
    return f"SELECT *, failures > 0 AS should_warn, failures > 0 AS should_error FROM ({rows})"


RAW_LAYER_CHECK_REPORT_SQL = _checks_sql()
