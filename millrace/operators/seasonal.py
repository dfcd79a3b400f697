"""Forecast many daily series with a weekly pattern, where that beats a straight line.

The weekly method is additive exponential smoothing with a level, a slope and one
value per weekday.  A series is one group of one value a day, so a group stays
small however many rows were loaded; all settings of the method run side by side
in one pass over it.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weights tried for the level, the slope and the weekday values.
LEVEL, SLOPE, SEASON = (0.3, 0.6, 0.9), (0.0, 0.1), (0.1, 0.3)
HELD_OUT, PERIODS, LEAST_DAYS = 7, 7, 30

MODEL_SCHEMA = ("status string, method string, weekly_mae double, drift_mae double, level_weight double, "
                "slope_weight double, season_weight double, forecast array<struct<date date, forecast double>>")


def predict_weekly(values: np.ndarray, weekdays: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, tuple[float, ...]]:
    """Values for the weekdays ``ahead`` of a series, and the weights that missed the series least."""
    a, b, g = np.array(list(product(LEVEL, SLOPE, SEASON))).T
    level, slope, season, missed = np.full(len(a), values[0]), np.zeros(len(a)), np.zeros((7, len(a))), np.zeros(len(a))
    for value, day in zip(values[1:].tolist(), weekdays[1:].tolist()):
        error = value - (level + slope + season[day])
        level = level + slope + a * error
        slope = slope + a * b * error
        season[day] += g * error
        missed += error * error
    best = int(np.argmin(missed))
    steps = np.arange(1, len(ahead) + 1)
    return level[best] + steps * slope[best] + season[ahead, best], (float(a[best]), float(b[best]), float(g[best]))


def predict_drift(values: np.ndarray, periods: int) -> np.ndarray:
    """The straight line through the first and the last value, carried on."""
    return values[-1] + np.arange(1, periods + 1) * (values[-1] - values[0]) / (len(values) - 1)


def _weekdays(dates: np.ndarray) -> np.ndarray:
    return (dates.astype("datetime64[D]").astype(np.int64) + 3) % 7


def fit_series(points: DataFrame, series: str, time: str, value: str) -> DataFrame:
    """Per series its method, errors, weights and forecast of the next working days.

    ``points`` has one usable value per series and day.  Both methods predict the
    last seven values from those before; the weekly one is taken if its mean
    absolute error is smaller.  The chosen method is then fitted anew on all values.
    Series of fewer than 30 days have the status ``too short`` and no forecast.
    """
    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < LEAST_DAYS:
            return pd.DataFrame([(key[0], "too short", *[None] * 7)])
        rows = rows.sort_values(time)
        values, dates = rows[value].to_numpy(np.float64), rows[time].to_numpy("datetime64[D]")
        days, kept, last = _weekdays(dates), values[:-HELD_OUT], values[-HELD_OUT:]
        weekly, _ = predict_weekly(kept, days[:-HELD_OUT], days[-HELD_OUT:])
        errors = [float(np.abs(last - found).mean()) for found in (weekly, predict_drift(kept, HELD_OUT))]
        ahead = np.busday_offset(dates[-1], np.arange(1, PERIODS + 1), roll="backward")
        forecast, weights = predict_weekly(values, days, _weekdays(ahead))
        method = "weekly" if errors[0] < errors[1] else "drift"
        if method == "drift":
            forecast, weights = predict_drift(values, PERIODS), (None,) * 3
        pairs = [{"date": d, "forecast": f} for d, f in zip(ahead.tolist(), forecast.tolist())]
        return pd.DataFrame([(key[0], "fitted", method, *errors, *weights, pairs)])

    schema = f"{series} {points.schema[series].dataType.simpleString()}, {MODEL_SCHEMA}"
    return points.select(series, time, F.col(value).cast("double").alias(value)).groupBy(series).applyInPandas(fit, schema)
