"""Forecast jobs over the listening log: one monthly play series per region.

A region is taken as stored, so case and trailing-space variants are separate
series; plays without a region or time are left out of every series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning, forecast
from tidewater.sources.tables import fresh_dir, read_drop, read_table

KEY = "region"


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = read_table(spark, tables_dir, "listening_logs").select(KEY, "listen_time")
    return forecast.monthly_series(logs, KEY, "listen_time")


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _series(spark, tables_dir)


def segment_order_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly order counts per customer city; orders without a known city are left out."""
    customers = cleaning.clean_customers(read_drop(spark, tables_dir, "customers")).select("customer_id", "city")
    orders = cleaning.clean_orders(read_drop(spark, tables_dir, "orders")).select("customer_id", "order_timestamp")
    return forecast.monthly_series(orders.join(customers, "customer_id"), "city", "order_timestamp")


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.holdout_split(_series(spark, tables_dir), KEY)


def forecast_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_status(_series(spark, tables_dir), KEY)


def holt_winters_fixed(spark: SparkSession, tables_dir: str, alpha: float = 0.3, beta: float = 0.05,
                       gamma: float = 0.2) -> DataFrame:
    out = forecast.holt_winters_test(_series(spark, tables_dir), KEY, alpha, beta, gamma)
    return out.select(KEY, "month_start", "forecast", "actual")


def holt_winters_fitted(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = forecast.holt_winters_test(_series(spark, tables_dir), KEY, None, None, None)
    return out.select(KEY, "month_start", "forecast", "alpha", "beta", "gamma")


def forecast_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast.forecast_metrics(holt_winters_fixed(spark, tables_dir), KEY)


def forecast_future(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Forecast the next 12 months of every 'ok' series and write them as one
    output folder per run (Parquet).  Returns the written forecasts."""
    out = forecast.forecast_future(_series(spark, tables_dir), KEY)
    path = output_dir or fresh_dir(spark, "forecast-future")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(KEY, F.col("date"), F.col("target"))


# Reference SQL (DuckDB) for the series preparation jobs.

MONTHLY_SERIES_SQL = """
WITH c AS (
  SELECT region, CAST(date_trunc('month', listen_time) AS DATE) AS month_start, count(*) AS target
  FROM listening_logs WHERE region IS NOT NULL AND listen_time IS NOT NULL GROUP BY 1, 2
), span AS (
  SELECT region, min(month_start) AS lo, max(month_start) AS hi FROM c GROUP BY region
), grid AS (
  SELECT region, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM span
)
SELECT g.region, g.month_start, CAST(c.target AS BIGINT) AS target
FROM grid g LEFT JOIN c ON g.region = c.region AND g.month_start = c.month_start
ORDER BY 1, 2
"""

FORECAST_STATUS_SQL = f"""
WITH series AS ({MONTHLY_SERIES_SQL})
SELECT region, count(*) AS months, count(*) FILTER (WHERE target IS NULL) AS gaps,
  CASE WHEN count(*) FILTER (WHERE target IS NULL) > 0 THEN 'gap'
       WHEN count(*) < 48 THEN 'short' ELSE 'ok' END AS status
FROM series GROUP BY region ORDER BY region
"""

HOLDOUT_SPLIT_SQL = f"""
WITH series AS ({MONTHLY_SERIES_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY month_start DESC) AS back FROM series)
SELECT region, month_start, target, CASE WHEN back <= 24 THEN 'test' ELSE 'train' END AS split
FROM ranked ORDER BY region, month_start
"""
