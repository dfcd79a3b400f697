"""Market-price flows: full refresh, incremental update with retention,
catch-up replay, and the forecast build.

The flows write versioned tables (see :class:`TableStore`); every step that
reads a table it is about to change reads a committed version and writes a new
one, so a failed run leaves the previous version live.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField, StructType)

from millrace.functions.numbers import nan_to_null
from millrace.operators import forecast, incremental, seasonal
from millrace.operators.table_store import TableStore
from millrace.sources import prices as price_sources

log = logging.getLogger(__name__)

# Layout of the integer price table a full refresh replaces.
REFRESH_SCHEMA = StructType([StructField("symbol", StringType()), StructField("date", DateType()),
                             *[StructField(c, LongType()) for c in ("open", "close", "high", "low", "volume")]])
# Layout of the stored daily price table the incremental load maintains.
STORED_SCHEMA = StructType([StructField("stock_symbol", StringType()), StructField("date", DateType()),
                            *[StructField(c, DoubleType()) for c in ("open", "close", "min", "max")],
                            StructField("volume", LongType())])


def refresh_prices(store: TableStore, payloads: DataFrame, table: str = "stock_prices") -> DataFrame:
    """Replace the integer price table with the bars parsed from ``payloads``.

    When several payloads carry the same (symbol, date) the latest (highest
    seq) wins.  The table is created if absent and replaced in one step.
    """
    store.ensure(table, REFRESH_SCHEMA)
    bars = price_sources.latest_bars(price_sources.parse_daily_series(payloads))
    store.replace(table, bars.select(*REFRESH_SCHEMA.fieldNames()))
    return store.read(table)


@dataclass
class UpdateReport:
    """What one incremental run did: rows added and deleted per symbol."""
    added: DataFrame
    deleted: DataFrame


def bars_to_append(stored: DataFrame, downloads: DataFrame, as_of: dt.date) -> DataFrame:
    """Downloaded bars after each symbol's stored mark, in the stored layout."""
    marks = incremental.high_water_marks(stored)
    return incremental.rows_after_marks(price_sources.normalize_bars(downloads), marks, as_of).select(
        *STORED_SCHEMA.fieldNames())


def append_bars(store: TableStore, downloads: DataFrame, as_of: dt.date, table: str = "stock_prices") -> DataFrame:
    """Append each symbol's bars after its stored mark, and return them.

    The new bars are also kept as table ``appended_bars`` and counted per symbol
    in ``append_report``.
    """
    store.replace("appended_bars", bars_to_append(store.read(table), downloads, as_of))
    new = store.read("appended_bars")
    store.append(table, new.sortWithinPartitions("stock_symbol", "date"))
    store.replace("append_report", incremental.rows_per_key(new, name="rows_added"))
    return new


def reconciled_bars(stored: DataFrame, downloads: DataFrame) -> DataFrame:
    """Stored bars with a download laid over them, one row per symbol and day.

    A downloaded number replaces the stored one; a missing one does not.
    Repeated rows of a day first become one, each column its greatest present
    value.  ``change`` says whether the day was ``added``, ``revised`` or ``kept``.
    """
    columns = ["open", "close", "min", "max", "volume"]

    def daily(bars: DataFrame, name: str) -> DataFrame:
        greatest = F.struct(*[F.max(nan_to_null(c)).alias(c) for c in columns])
        return bars.groupBy("stock_symbol", "date").agg(greatest.alias(name))

    both = daily(stored, "old").join(daily(price_sources.bars_with_gaps(downloads), "new"), ["stock_symbol", "date"],
                                     "full_outer")
    values = both.select("stock_symbol", "date", "old", *[
        F.coalesce(f"new.{c}", f"old.{c}", *([F.lit(0)] if c == "volume" else [])).alias(c) for c in columns])
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"old.{c}")) for c in columns])
    change = F.when(F.col("old").isNull(), "added").when(same, "kept").otherwise("revised")
    return values.select("stock_symbol", "date", *columns, change.alias("change"))


def reconcile_prices(store: TableStore, downloads: DataFrame, table: str = "stock_prices") -> DataFrame:
    """Replace the stored table with its reconciled rows, and return them with their change.

    ``reconcile_report`` counts the changes per symbol.
    """
    store.replace("reconciled_prices", reconciled_bars(store.read(table), downloads))
    found = store.read("reconciled_prices")
    store.replace(table, found.drop("change"))
    store.replace("reconcile_report", found.groupBy("stock_symbol").agg(
        *[F.count_if(F.col("change") == c).alias(f"rows_{c}") for c in ("added", "revised")]))
    return found


def fit_model(store: TableStore, prices: DataFrame, series: str = "stock_symbol", time: str = "date",
              target: str = "close") -> DataFrame:
    """Fit every series and write the parameters as table ``forecast_model``.

    Series that could not be fitted are listed with the reason in
    ``skipped_series``; the log says how many there are of each kind.
    """
    store.replace("forecast_model", forecast.fit_drift(prices, series, time, target))
    params = store.read("forecast_model")
    store.replace("skipped_series", params.where(F.col("status") != forecast.FITTED).select(series, "status"))
    for row in store.read("skipped_series").groupBy("status").count().collect():
        log.warning("forecast skipped %d series (%s), listed in %s", row["count"], row["status"],
                    store.table_dir("skipped_series"))
    return params


def update_prices(store: TableStore, downloads: DataFrame, as_of: dt.date, table: str = "stock_prices",
                  keep: int = 180, backfill_days: int = 180) -> UpdateReport:
    """Append each symbol's bars after its stored mark, then keep its newest rows.

    The new rows are few and depend only on committed inputs (the download
    and the stored version), so they are cached rather than written; a lost
    executor recomputes its part from those files.  The append and the
    retention commit together: the next version holds the stored rows plus
    the new ones (written oldest first per symbol) minus the rows retention
    deletes, published in one step, so a failed run changes nothing.
    The version the run started from is kept.  A rerun with the same
    download adds and deletes nothing.
    """
    start = store.current_version(table)
    stored = store.read(table, start)
    marks = incremental.high_water_marks(stored)
    found = incremental.rows_after_marks(price_sources.normalize_bars(downloads), marks, as_of,
                                         backfill_days=backfill_days).select(*STORED_SCHEMA.fieldNames())
    new = found.persist()
    try:
        survivors, deleted = incremental.retain_latest(stored.unionByName(new), keep)
        store.replace(table, survivors.sortWithinPartitions("stock_symbol", "date"))
    finally:
        new.unpersist()
    return UpdateReport(incremental.rows_per_key(found, name="rows_added"),
                        incremental.rows_per_key(deleted, name="rows_deleted"))


def replay_updates(store: TableStore, daily_downloads: Iterable[tuple[dt.date, DataFrame]],
                   table: str = "stock_prices", keep: int = 180) -> None:
    """Run :func:`update_prices` once per day in increasing order, as a
    scheduler catching up would; each day's run commits before the next."""
    for day, downloads in sorted(daily_downloads, key=lambda p: p[0]):
        update_prices(store, downloads, day, table, keep)
        log.info("price update for %s committed as version %s", day, store.current_version(table))
        store.drop_replaced(table)


def forecast_prices(store: TableStore, prices: DataFrame, periods: int = 7,
                    series: str = "stock_symbol", time: str = "date", target: str = "close") -> DataFrame:
    """Fit, evaluate, predict and publish actuals stacked with forecasts.

    Writes the parameter table (skipped series keep their reason), the
    evaluation metrics, the forecast table and the combined table; the
    training view is registered as a temporary view.
    """
    training = forecast.training_points(prices, series, time, target)
    training.createOrReplaceTempView("price_training")
    params = fit_model(store, prices, series, time, target)
    store.replace("forecast_metrics", forecast.evaluate_drift(prices, series=series, time=time, target=target))
    store.replace("forecast", forecast.predict_drift(params, periods, series=series))
    store.replace("forecast_final", forecast.actuals_with_forecast(prices, store.read("forecast"), series, time,
                                                                   target))
    return store.read("forecast_final")


def forecast_weekly(store: TableStore, closes: DataFrame, series: str = "stock_symbol", time: str = "date",
                    target: str = "close") -> DataFrame:
    """Forecast every series with a weekly pattern or a straight line, whichever did better lately.

    ``closes`` has one usable number per series and day.  Writes the fitted
    models (``seasonal_models``), the series too short to fit
    (``skipped_seasonal_series``) and the forecast table, which it returns.
    """
    store.replace("seasonal_models", seasonal.fit_series(closes, series, time, target))
    models = store.read("seasonal_models")
    store.replace("skipped_seasonal_series", models.where(F.col("status") != "fitted").select(series, "status"))
    store.replace("seasonal_forecast", models.select(series, "method", "weekly_mae", "drift_mae", F.inline("forecast"))
                  .select(series, "date", "method", "forecast", "weekly_mae", "drift_mae"))
    return store.read("seasonal_forecast")
