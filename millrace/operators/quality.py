"""Data-quality checks: not-null, unique, primary key, column rules and suites.

Checks return DataFrames of failing rows or values so that a report is one
Spark job; only the functions named ``assert_*`` run an action and raise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (a not-null check fails when any are returned)."""
    return df.where(F.col(col).isNull())


def repeated_values(df: DataFrame, col: str) -> DataFrame:
    """``(unique_field, n_records)`` for each non-NULL value of ``col`` that
    occurs more than once.  NULL is ignored.  Counting is partial per task, so
    a hot value does not overload one task."""
    return (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def most_frequent_key(df: DataFrame, key: str) -> DataFrame:
    """One row: the most frequent value of ``key`` (NULL counted as a value,
    ties to the smallest value), its row count ``n_records`` and ``passed``
    (at most one row).  An empty input gives NULL, 0 and true.

    The winner is a global ``min`` over per-key counts, so no sort is needed.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.agg(F.min(F.struct((-F.col("_n")).alias("neg_n"), F.col(key).alias("k"))).alias("b"))
    n = F.coalesce(-F.col("b.neg_n"), F.lit(0)).cast("long")
    return best.select(F.col("b.k").alias(key), n.alias("n_records"), (n <= 1).alias("passed"))


class PrimaryKeyError(ValueError):
    """A key that should be unique occurs more than once."""


def assert_primary_key(df: DataFrame, key: str) -> None:
    """Raise :class:`PrimaryKeyError` naming the most repeated key, if any."""
    row = most_frequent_key(df, key).first()
    if row is not None and not row["passed"]:
        raise PrimaryKeyError(f"{key} {row[key]!r} occurs {row['n_records']} times")


# ---- column rules ----------------------------------------------------------

@dataclass(frozen=True)
class ColumnRule:
    """A column rule of a raw table: not NULL and/or a maximum length."""
    column: str
    not_null: bool = False
    max_length: int | None = None

    def broken(self) -> list[tuple[Column, str]]:
        c = F.col(self.column)
        out = []
        if self.not_null:
            out.append((c.isNull(), f"{self.column} null"))
        if self.max_length is not None:
            out.append((F.char_length(c) > self.max_length, f"{self.column} too long"))
        return out


def rule_violation(rules: Sequence[ColumnRule]) -> Column:
    """The reason of the first broken rule, in order, or NULL when all hold."""
    reason = F.lit(None).cast("string")
    for cond, name in reversed([pair for rule in rules for pair in rule.broken()]):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def split_by_rules(df: DataFrame, rules: Sequence[ColumnRule]) -> tuple[DataFrame, DataFrame]:
    """``(passing rows, rejected rows with a reason column)``."""
    flagged = df.withColumn("reason", rule_violation(rules))
    return flagged.where(F.col("reason").isNull()).drop("reason"), flagged.where(F.col("reason").isNotNull())


# ---- check suites ----------------------------------------------------------

@dataclass(frozen=True)
class Check:
    model: str
    column: str
    test: str  # 'not_null' or 'unique'

    @property
    def name(self) -> str:
        return f"{self.test}_{self.model}_{self.column}"


def _suite(spec: Sequence[tuple[str, Sequence[tuple[str, Sequence[str]]]]]) -> list[Check]:
    return [Check(model, column, test) for model, columns in spec for column, tests in columns for test in tests]


# The declared checks of the music models: model, then (column, tests).
MUSIC_CHECKS = _suite([
    ("tracks", [("track_id", ["not_null", "unique"]), ("track_popularity", ["not_null"]),
                ("explicit", ["not_null"])]),
    ("avg_popularity", [("release_year", ["not_null"]), ("avg_popularity", ["not_null"])]),
    ("top_tracks_by_day", [("release_year", ["not_null"]), ("track_id", ["not_null"]), ("rank", ["not_null"])]),
    ("explicit_vs_clean", [("release_year", ["not_null"]), ("explicit", ["not_null"]),
                           ("avg_popularity", ["not_null"])]),
    ("albums", [("track_id", ["not_null"]), ("album_id", ["not_null"]), ("album_popularity", ["not_null"]),
                ("release_date", ["not_null"])]),
    ("avg_album_popularity_by_year", [("release_year", ["not_null"]), ("avg_album_popularity", ["not_null"])]),
    ("label_performance", [("label", ["not_null"]), ("album_count", ["not_null"]),
                           ("avg_popularity", ["not_null"])]),
    ("album_type_distribution", [("album_type", ["not_null"]), ("release_year", ["not_null"]),
                                 ("album_count", ["not_null"])]),
    ("track_length_trend", [("release_year", ["not_null"]), ("avg_duration_sec", ["not_null"])]),
    ("artist", [("artist_id", ["not_null", "unique"]), ("name", ["not_null"]),
                ("artist_popularity", ["not_null"]), ("followers", ["not_null"])]),
    ("top_artist_by_followers", [("name", ["not_null"]), ("followers", ["not_null"]),
                                 ("artist_popularity", ["not_null"])]),
    ("top_artist_by_popularity", [("name", ["not_null"]), ("artist_popularity", ["not_null"]),
                                  ("followers", ["not_null"])]),
    ("genre_popularity", [("primary_genre", ["not_null"]), ("artist_count", ["not_null"]),
                          ("avg_popularity", ["not_null"]), ("avg_followers", ["not_null"])]),
    ("explicit_percent_by_genre", [("genre", ["not_null"]), ("total_tracks", ["not_null"]),
                                   ("explicit_tracks", ["not_null"]), ("explicit_percentage", ["not_null"])]),
    ("top_artists_followers_and_popularity", [("artist_name", ["not_null"]), ("followers", ["not_null"]),
                                              ("avg_track_popularity", ["not_null"])]),
    ("longest_tracks", [("track_name", ["not_null"]), ("artist_0", ["not_null"]), ("duration_min", ["not_null"])]),
    ("short_popular_tracks", [("track_name", ["not_null"]), ("artist_0", ["not_null"]),
                              ("duration_sec", ["not_null"]), ("track_popularity", ["not_null"])]),
    ("one_hit_wonders", [("artist_0", ["not_null"]), ("track_count", ["not_null"])]),
])

# The declared checks of the session summary.
SESSION_CHECKS = _suite([("session_summary", [("session_id", ["not_null", "unique"])])])


def check_raw_table(df: DataFrame, name: str, keys: Sequence[str], required: Sequence[str] = (),
                    max_lengths: Mapping[str, int] | None = None, warn_above: int = 0,
                    error_above: int = 0) -> DataFrame:
    """Key, presence and length checks of a raw table, each with a warning and an error outcome.

    One row per check: ``(table_name, column_name, check_name, failures,
    should_warn, should_error)``.  A key may be several columns, written with
    commas; it is NULL when any of them is.  The row checks share one scan.
    """
    row_checks = [(column, "not_null", reduce(or_, [F.col(c).isNull() for c in column.split(",")]))
                  for column in (*keys, *required)]
    row_checks += [(column, "max_length", F.char_length(column) > length)
                   for column, length in (max_lengths or {}).items()]
    counted = df.agg(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
                 F.count_if(failed).alias("failures")) for column, check, failed in row_checks]).alias("checks"))
    report = counted.select(F.inline("checks"))
    for key in keys:
        columns = key.split(",")
        repeated = df.dropna(subset=columns).groupBy(*columns).count().where("count > 1")
        report = report.unionByName(repeated.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(key).alias("column_name"), F.lit("unique").alias("check_name"), "failures"))
    return report.select(F.lit(name).alias("table_name"), "column_name", "check_name", "failures",
                         (F.col("failures") > warn_above).alias("should_warn"),
                         (F.col("failures") > error_above).alias("should_error"))


def run_checks(models: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run a suite and report ``(check_name, model, column_name, test,
    failures, status)``, one row per check.

    All not-null checks of a model share one aggregate (one scan).  A unique
    check's failures are the repeated values, not the rows involved.
    """
    parts = []
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        by_model.setdefault(check.model, []).append(check)
    for model, model_checks in by_model.items():
        df = models[model]
        nulls = [c for c in model_checks if c.test == "not_null"]
        if nulls:
            counts = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"n{i}") for i, c in enumerate(nulls)])
            stacked = F.explode(F.array(*[
                F.struct(F.lit(c.name).alias("check_name"), F.lit(c.model).alias("model"),
                         F.lit(c.column).alias("column_name"), F.lit(c.test).alias("test"),
                         F.col(f"n{i}").cast("long").alias("failures"))
                for i, c in enumerate(nulls)]))
            parts.append(counts.select(stacked.alias("r")).select("r.*"))
        for c in model_checks:
            if c.test == "unique":
                n = repeated_values(df, c.column).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(n.select(F.lit(c.name).alias("check_name"), F.lit(c.model).alias("model"),
                                      F.lit(c.column).alias("column_name"), F.lit(c.test).alias("test"),
                                      F.col("failures").cast("long")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
