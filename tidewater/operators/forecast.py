"""Seasonal forecasting of many monthly series at once.

Series are built, checked and split with DataFrame operations.  The fits run as
one ``applyInPandas`` task per series key: Spark shuffles the (small) monthly
points by key and each Python task filters one series with NumPy, so the number
of series can grow without limit while every group stays one series long.
"""

from __future__ import annotations

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import holt_winters

PERIOD = 12
TEST_MONTHS = 24
FUTURE_MONTHS = 12

# Workers receive the NumPy kernel by value, so they need no installed package.
cloudpickle.register_pickle_by_value(holt_winters)


def monthly_series(events: DataFrame, key: str, ts: str) -> DataFrame:
    """One count series per key value on a gapless month grid; empty months are null.

    Rows with a null key or time are left out.  The grid runs from the key's
    first month with rows to its last.
    """
    counts = (
        events.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
        .groupBy(F.col(key), F.trunc(F.col(ts), "month").cast("date").alias("month_start"))
        .agg(F.count(F.lit(1)).alias("target"))
    )
    span = counts.groupBy(key).agg(F.min("month_start").alias("_lo"), F.max("month_start").alias("_hi"))
    grid = span.select(key, F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month_start"))
    return grid.join(counts, [key, "month_start"], "left").select(key, "month_start", F.col("target").cast("bigint"))


def holdout_split(series: DataFrame, key: str, test_months: int = TEST_MONTHS) -> DataFrame:
    """Mark each series' latest ``test_months`` grid months 'test', the rest 'train'.

    The grid has no gaps, so the test months are those after the last month
    minus ``test_months``; no window over the series is needed.
    """
    last = series.groupBy(key).agg(F.max("month_start").alias("_last"))
    out = series.join(last, key)
    split = F.when(F.col("month_start") > F.add_months("_last", -test_months), "test").otherwise("train")
    return out.select(key, "month_start", "target", split.alias("split"))


def forecast_status(series: DataFrame, key: str, period: int = PERIOD, test_months: int = TEST_MONTHS) -> DataFrame:
    """'gap' when a grid month is empty, else 'short' below two seasons plus the
    test months, else 'ok'."""
    stats = series.groupBy(key).agg(
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.count(F.when(F.col("target").isNull(), 1)).cast("bigint").alias("gaps"),
    )
    status = (
        F.when(F.col("gaps") > 0, "gap")
        .when(F.col("months") < 2 * period + test_months, "short")
        .otherwise("ok")
    )
    return stats.select(key, "months", "gaps", status.alias("status"))


def _ok_series(series: DataFrame, key: str, period: int, test_months: int) -> DataFrame:
    ok = forecast_status(series, key, period, test_months).where(F.col("status") == "ok").select(key)
    return series.join(ok, key, "left_semi")


def holt_winters_test(series: DataFrame, key: str, alpha: float | None = 0.3, beta: float | None = 0.05,
                      gamma: float | None = 0.2, period: int = PERIOD, test_months: int = TEST_MONTHS) -> DataFrame:
    """Forecast every 'ok' series' test months from its training months.

    With all three parameters given the model is applied as is; with any of
    them None the parameters are fitted per series by least one-step squared
    error over training months period+1..T, and reported on every row.
    """
    fitted = alpha is None or beta is None or gamma is None
    key_type = series.schema[key].dataType.simpleString()

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_start")
        y = pdf["target"].to_numpy(dtype=float)
        train, test = y[:-test_months], pdf.iloc[-test_months:]
        if fitted:
            (a, b, g), _ = holt_winters.fit(train, period)
        else:
            a, b, g = alpha, beta, gamma
        fc = holt_winters.forecast(train, a, b, g, test_months, period)
        return pd.DataFrame({
            key: test[key].to_numpy(), "month_start": test["month_start"].to_numpy(), "forecast": fc,
            "actual": test["target"].to_numpy(dtype="int64"), "alpha": a, "beta": b, "gamma": g,
        })

    schema = f"{key} {key_type}, month_start date, forecast double, actual bigint, alpha double, beta double, gamma double"
    return _ok_series(series, key, period, test_months).groupBy(key).applyInPandas(per_series, schema)


def forecast_metrics(test_forecasts: DataFrame, key: str) -> DataFrame:
    """MAE, RMSE and MAPE (percent, over non-zero actuals) per series."""
    e = F.col("actual") - F.col("forecast")
    return test_forecasts.groupBy(key).agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(F.when(F.col("actual") != 0, F.abs(e / F.col("actual")))) * 100).alias("mape"),
    )


def forecast_future(series: DataFrame, key: str, alpha: float = 0.3, beta: float = 0.05, gamma: float = 0.2,
                    steps: int = FUTURE_MONTHS, period: int = PERIOD, test_months: int = TEST_MONTHS) -> DataFrame:
    """Refit every 'ok' series on all its months and forecast the next ``steps``
    months, rounded to whole units (halves to even)."""
    key_type = series.schema[key].dataType.simpleString()

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month_start")
        y = pdf["target"].to_numpy(dtype=float)
        fc = holt_winters.forecast(y, alpha, beta, gamma, steps, period)
        return pd.DataFrame({key: pdf[key].iloc[:1].repeat(steps).to_numpy(),
                             "h": list(range(1, steps + 1)), "target": fc})

    schema = f"{key} {key_type}, h int, target double"
    fc = _ok_series(series, key, period, test_months).groupBy(key).applyInPandas(per_series, schema)
    last = series.groupBy(key).agg(F.max("month_start").alias("_last"))
    return fc.join(last, key).select(
        key, F.add_months("_last", F.col("h")).alias("date"), F.bround("target", 0).alias("target"))
