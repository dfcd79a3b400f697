"""Drift forecasts for many series at once, with prediction intervals.

The drift method (Hyndman and Athanasopoulos, *Forecasting: Principles and
Practice*, 3rd ed., ch. 5) extends the line from a series' first to its last
point.  With n points, ``slope = (last - first) / (n - 1)`` and ``sigma`` is
the sample standard deviation of the first differences.  Step h forecasts
``last + h * slope`` with bounds ``+/- z * sigma * sqrt(h * (1 + h / (n - 1)))``.

Every step is a grouped aggregate or a window per series, so a million series
fit in one job; a series is skipped (with its reason) rather than failing the
others.  Points are first reduced per (series, time) so that repeated rows of
one hot series cannot inflate a window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Z_95 = 1.959964
FITTED, TOO_FEW, REPEATED = "fitted", "too_few_points", "repeated_date"
# Names of the evaluation metrics, as reported.
METRICS = ["MAE", "MSE", "MAPE", "SMAPE", "MDA", "COVERAGE_INTERVAL=0.95", "WINKLER_ALPHA=0.05"]


def training_points(df: DataFrame, series: str, time: str, target: str) -> DataFrame:
    """``(series, time, target)`` with NULL targets dropped."""
    return df.select(series, time, target).where(F.col(target).isNotNull())


def _per_time(points: DataFrame, series: str, time: str, target: str) -> DataFrame:
    return points.groupBy(series, time).agg(F.count(F.lit(1)).alias("_k"), F.min(target).alias(target))


def _drift_stats(per_time: DataFrame, series: str, time: str, target: str) -> DataFrame:
    w = Window.partitionBy(series).orderBy(time)
    diffs = per_time.withColumn("_d", F.col(target) - F.lag(target).over(w))
    return diffs.groupBy(series).agg(
        F.sum("_k").alias("n_points"),
        F.max("_k").alias("_max_k"),
        F.max(time).alias("last_date"),
        F.max_by(target, time).alias("last_close"),
        F.min_by(target, time).alias("_first"),
        F.stddev_samp("_d").alias("sigma"))


def fit_drift(df: DataFrame, series: str = "stock_symbol", time: str = "date", target: str = "close",
              min_points: int = 3) -> DataFrame:
    """One parameter row per series: ``status, n_points, last_date,
    last_close, slope, sigma``.  Series with fewer than ``min_points``
    non-NULL targets, or a repeated time, are kept with NULL parameters and
    their reason as status."""
    keys = df.select(series).distinct()
    stats = _drift_stats(_per_time(training_points(df, series, time, target), series, time, target),
                         series, time, target)
    j = keys.join(stats, series, "left")
    n = F.coalesce(F.col("n_points"), F.lit(0)).cast("long")
    status = (F.when(n < min_points, F.lit(TOO_FEW))
              .when(F.col("_max_k") > 1, F.lit(REPEATED))
              .otherwise(F.lit(FITTED)))
    ok = status == FITTED
    slope = (F.col("last_close") - F.col("_first")) / (n - 1)
    return j.select(series, status.alias("status"), n.alias("n_points"),
                    F.when(ok, F.col("last_date")).alias("last_date"),
                    F.when(ok, F.col("last_close")).cast("double").alias("last_close"),
                    F.when(ok, slope).cast("double").alias("slope"),
                    F.when(ok, F.col("sigma")).cast("double").alias("sigma"))


def _half_width(sigma: Column, h: Column, n: Column, z: float) -> Column:
    return F.lit(z) * sigma * F.sqrt(h * (F.lit(1.0) + h / (n - 1)))


def predict_drift(params: DataFrame, periods: int = 7, z: float = Z_95, series: str = "stock_symbol") -> DataFrame:
    """``(series, ts, forecast, lower_bound, upper_bound)`` for steps 1..periods
    of every fitted series; ``ts`` is midnight of the last date plus h days."""
    fitted = params.where(F.col("status") == FITTED)
    steps = fitted.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    h = F.col("h").cast("double")
    f = F.col("last_close") + h * F.col("slope")
    half = _half_width(F.col("sigma"), h, F.col("n_points").cast("double"), z)
    return steps.select(F.col(series).alias("series"),
                        F.date_add("last_date", F.col("h")).cast("timestamp_ntz").alias("ts"),
                        f.alias("forecast"), (f - half).alias("lower_bound"), (f + half).alias("upper_bound"))


def evaluate_drift(df: DataFrame, holdout: int = 7, min_points: int = 10, z: float = Z_95, alpha: float = 0.05,
                   series: str = "stock_symbol", time: str = "date", target: str = "close") -> DataFrame:
    """Hold out each series' last ``holdout`` points, fit on the rest and score.

    Returns ``(series, error_metric, metric_value)`` for the metrics in
    :data:`METRICS`; series with fewer than ``min_points`` points or a
    repeated time are not scored.
    """
    per = _per_time(training_points(df, series, time, target), series, time, target)
    bad = per.groupBy(series).agg(F.sum("_k").alias("_n"), F.max("_k").alias("_mk"))
    ok = bad.where((F.col("_n") >= min_points) & (F.col("_mk") == 1)).select(series)
    pts = per.join(ok, series, "left_semi")
    back = Window.partitionBy(series).orderBy(F.col(time).desc())
    ranked = pts.withColumn("_rb", F.row_number().over(back))
    train = ranked.where(F.col("_rb") > holdout)
    test = ranked.where(F.col("_rb") <= holdout).withColumn("k", F.lit(holdout + 1) - F.col("_rb"))
    st = _drift_stats(train, series, time, target).select(
        series, F.col("n_points").alias("m"), F.col("last_close").alias("y0"),
        ((F.col("last_close") - F.col("_first")) / (F.col("n_points") - 1)).alias("slope"), "sigma")
    k = F.col("k").cast("double")
    y = F.col(target)
    f = F.col("y0") + k * F.col("slope")
    half = _half_width(F.col("sigma"), k, F.col("m").cast("double"), z)
    scored = (test.join(st, series)
              .select(series, "k", y.alias("y"), f.alias("f"), (f - half).alias("l"), (f + half).alias("u"), "y0"))
    prev = F.coalesce(F.lag("y").over(Window.partitionBy(series).orderBy("k")), F.col("y0"))
    scored = scored.withColumn("yp", prev)
    e = F.col("y") - F.col("f")
    ay = F.abs(F.col("y"))
    denom = ay + F.abs(F.col("f"))
    outside = F.greatest(F.col("l") - F.col("y"), F.lit(0.0)) + F.greatest(F.col("y") - F.col("u"), F.lit(0.0))
    metrics = scored.groupBy(series).agg(
        F.avg(F.abs(e)).alias("MAE"),
        F.avg(e * e).alias("MSE"),
        F.avg(F.when(F.col("y") != 0, F.abs(e) / ay)).alias("MAPE"),
        F.avg(F.when(denom != 0, F.lit(2.0) * F.abs(e) / denom)).alias("SMAPE"),
        F.avg((F.signum(F.col("y") - F.col("yp")) == F.signum(F.col("f") - F.col("yp"))).cast("double")).alias("MDA"),
        F.avg(((F.col("l") <= F.col("y")) & (F.col("y") <= F.col("u"))).cast("double")).alias("COV"),
        F.avg((F.col("u") - F.col("l")) + F.lit(2.0 / alpha) * outside).alias("WINK"))
    cols = {"MAE": "MAE", "MSE": "MSE", "MAPE": "MAPE", "SMAPE": "SMAPE", "MDA": "MDA",
            "COVERAGE_INTERVAL=0.95": "COV", "WINKLER_ALPHA=0.05": "WINK"}
    stacked = F.explode(F.array(*[F.struct(F.lit(name).alias("error_metric"), F.col(c).alias("metric_value"))
                                  for name, c in cols.items()]))
    return metrics.select(series, stacked.alias("m")).select(series, "m.error_metric", "m.metric_value")


def score_arrived(forecasts: DataFrame, actuals: DataFrame, params: DataFrame, series: str = "stock_symbol",
                  time: str = "date", target: str = "close") -> DataFrame:
    """Stored forecasts beside the actual values that arrived for their days.

    ``horizon`` counts days since the series' last fitted point.  Repeated
    actuals of a day give their greatest value; a NULL or NaN one does not count.
    """
    known = (actuals.where(F.col(target).isNotNull() & ~F.isnan(target)).groupBy(series, time)
             .agg(F.max(target).alias("actual")))
    made = forecasts.select(F.col("series").alias(series), F.col("ts").cast("date").alias(time), "forecast",
                            "lower_bound", "upper_bound")
    return (made.join(known, [series, time]).join(params.select(series, "last_date"), series)
            .select(series, time, F.datediff(time, "last_date").cast("long").alias("horizon"), "forecast",
                    "lower_bound", "upper_bound", "actual", (F.col("actual") - F.col("forecast")).alias("error"),
                    F.col("actual").between(F.col("lower_bound"), F.col("upper_bound")).alias("inside")))


def actuals_with_forecast(prices: DataFrame, forecasts: DataFrame, series: str = "stock_symbol",
                          time: str = "date", target: str = "close") -> DataFrame:
    """Actual rows and forecast rows stacked: ``(series, date, actual,
    forecast, lower_bound, upper_bound)``, each half NULL in the other's
    columns.  Series names lose any double quotes."""
    actual = prices.select(F.col(series), F.col(time).alias("date"), F.col(target).cast("double").alias("actual"))
    fc = forecasts.select(F.translate("series", '"', "").alias(series), F.col("ts").cast("date").alias("date"),
                          "forecast", "lower_bound", "upper_bound")
    return actual.unionByName(fc, allowMissingColumns=True).select(
        series, "date", "actual", "forecast", "lower_bound", "upper_bound")
