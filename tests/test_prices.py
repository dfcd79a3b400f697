"""Price loads and forecasts against the same results in SQL, plus rules on built rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from millrace.operators import forecast, incremental


D = dt.date


def _bars(spark, rows):
    return spark.createDataFrame(rows, "stock_symbol string, date date")


def test_retention_deletes_straddling_duplicates(spark):
    days = [D(2024, 1, 1) + dt.timedelta(days=i) for i in range(181)]
    keep, gone = incremental.retain_latest(_bars(spark, [("A", d) for d in days]), 180)
    assert keep.count() == 180 and gone.collect()[0].date == days[0]
    # the 180th and 181st newest rows share a date: both go
    rows = [("A", d) for d in days[1:]] + [("A", days[1])]
    keep, gone = incremental.retain_latest(_bars(spark, rows), 180)
    assert keep.count() == 179 and gone.count() == 2


def test_rows_after_marks(spark):
    stored = _bars(spark, [("A", D(2024, 6, 10))])
    incoming = _bars(spark, [("A", D(2024, 6, 9)), ("A", D(2024, 6, 10)), ("A", D(2024, 6, 11)),
                             ("B", D(2023, 12, 30)), ("B", D(2023, 12, 31)), ("B", D(2024, 6, 29))])
    marks = incremental.high_water_marks(stored)
    got = sorted(tuple(r) for r in incremental.rows_after_marks(incoming, marks, D(2024, 6, 28)).collect())
    assert got == [("A", D(2024, 6, 11)), ("B", D(2023, 12, 31))]


def test_drift_on_a_line_has_zero_width(spark):
    df = spark.createDataFrame([("s", D(2024, 1, i), float(i)) for i in range(1, 5)] + [("t", D(2024, 1, 1), 1.0),
                                ("t", D(2024, 1, 2), 2.0)], "stock_symbol string, date date, close double")
    params = {r.stock_symbol: r for r in forecast.fit_drift(df).collect()}
    assert params["t"].status == "too_few_points" and params["t"].slope is None
    assert params["s"].slope == 1.0 and params["s"].sigma == 0.0
    pred = forecast.predict_drift(forecast.fit_drift(df)).orderBy("ts").collect()
    assert [p.forecast for p in pred] == [5.0, 6.0, 7.0, 8.0, 9.0, 10.0, 11.0]
    assert all(p.lower_bound == p.upper_bound == p.forecast for p in pred)


def test_append_and_fit_write_their_reports(spark, tmp_path):
    from millrace.operators.table_store import TableStore
    from millrace.plans import prices as flows
    store = TableStore(spark, str(tmp_path))
    columns = "stock_symbol string, date date, open double, close double, min double, max double, volume long"
    days = [D(2024, 6, d) for d in (3, 4, 5)]
    store.replace("stock_prices", spark.createDataFrame(
        [("A", day, 1.0, 1.0, 1.0, 1.0, 1) for day in days] + [("B", days[0], 1.0, 1.0, 1.0, 1.0, 1)], columns))
    downloads = spark.createDataFrame(
        [(s, dt.datetime(2024, 6, d), 2.0, 2.0, 2.0, 2.0, 2.0) for s, d in (("A", 5), ("A", 6), ("B", 4), ("B", 5))],
        "symbol string, bar_time timestamp, open double, high double, low double, close double, volume double")
    assert flows.append_bars(store, downloads, D(2024, 6, 28)).count() == 3
    assert store.read("stock_prices").count() == 7
    assert {tuple(r) for r in store.read("append_report").collect()} == {("A", 1), ("B", 2)}
    flows.fit_model(store, store.read("stock_prices").where("stock_symbol = 'A' OR date < '2024-06-05'"))
    assert [tuple(r) for r in store.read("skipped_series").collect()] == [("B", "too_few_points")]


def test_reconciling_again_changes_nothing(spark, sf_small, tmp_path):
    from millrace.operators.table_store import TableStore
    from millrace.plans import prices as flows
    from millrace.sources.tables import read_source
    store = TableStore(spark, str(tmp_path))
    store.replace("stock_prices", read_source(spark, sf_small, "price_history"))
    downloads = read_source(spark, sf_small, "price_downloads")
    first = flows.reconcile_prices(store, downloads)
    again = flows.reconcile_prices(store, downloads)
    assert {r.change for r in first.select("change").distinct().collect()} == {"added", "revised", "kept"}
    assert again.where("change <> 'kept'").isEmpty()
    assert first.drop("change").exceptAll(again.drop("change")).isEmpty()
