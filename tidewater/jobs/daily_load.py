"""Jobs of the daily incremental load over the raw drops (one run per delivery day)."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.quality import LOG_SCHEMA
from tidewater.plans import daily, etl, repair
from tidewater.plans.warehouse import KEYS, Warehouse
from tidewater.sources.stores import FolderTables
from tidewater.sources.tables import fresh_dir, read_drops


def daily_incremental_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every delivery day in day order into an empty warehouse; the order facts.

    The days are replayed set-based (see ``tidewater.plans.daily``) and written
    with their marks, as one run per day would have left the warehouse.
    """
    wh = Warehouse(spark, warehouse_dir or fresh_dir(spark, "daily-warehouse"))
    daily.apply_replay(wh, daily.replay(spark, read_drops(spark, tables_dir)))
    return wh.table("fact_order")


def skipped_late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged orders the daily load never inserts, with the order mark of their day."""
    return daily.skipped_late_orders(spark, daily.replay(spark, read_drops(spark, tables_dir)))


def daily_load_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each marked table's mark before and after every delivery day of the daily load."""
    return daily.marks_by_day(spark, daily.replay(spark, read_drops(spark, tables_dir)))


def resume_after_failure(spark: SparkSession, tables_dir: str, fail_after: str = "fact_order") -> DataFrame:
    """The daily load stopped once, after a write on a day in the middle of the
    deliveries, and started again at that day; the order facts at the end."""
    drops = read_drops(spark, tables_dir)
    order_days = sorted(r[0] for r in drops["orders"].select(daily.DAY).distinct().collect())
    fail_day = order_days[len(order_days) // 2]
    wh = daily.resume_after_failure(spark, drops, fresh_dir(spark, "resume-warehouse"),
                                    fresh_dir(spark, "resume-staging"), fail_day, fail_after)
    return wh.table("fact_order")


def repair_daily_load(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every delivery day, then add the late rows and relink the placeholders; the facts changed."""
    wh = Warehouse(spark, warehouse_dir or fresh_dir(spark, "repaired-warehouse"))
    days = daily.replay(spark, read_drops(spark, tables_dir), keep_origins=True)
    daily.apply_replay(wh, days)
    return repair.repair(wh, days)


def catch_up_load(spark: SparkSession, tables_dir: str, first_day: date = date(2024, 1, 1)) -> DataFrame:
    """Load the days before an outage one by one, then all later ones in one run; the facts at the end."""
    drops = read_drops(spark, tables_dir)
    wh, staging_dir = Warehouse(spark, fresh_dir(spark, "caught-up-warehouse")), fresh_dir(spark, "staging")
    before = daily.replay(spark, drops, last_day=first_day - timedelta(days=1))
    daily.apply_replay(wh, before)
    daily.stage_as_of(spark, before, staging_dir)
    daily.catch_up(wh, drops, staging_dir, first_day)
    facts = None
    for table in ("fact_order", "fact_payment", "fact_event"):
        rows = wh.table(table)
        product = "product_id" if "product_id" in rows.columns else F.lit(None).cast("string").alias("product_id")
        part = rows.select(F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("record_id"), "customer_id", product, "date_id")
        facts = part if facts is None else facts.unionByName(part)
    return facts


def append_daily_staging(spark: SparkSession, tables_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Stage every delivery day beside the earlier ones; rows staged per table and day."""
    return etl.append_staged_days(spark, read_drops(spark, tables_dir), staging_dir or fresh_dir(spark, "staged-days"))


def daily_error_log(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Check each delivery day's rows against each other and log the findings of all days."""
    tables = FolderTables(spark, log_dir or fresh_dir(spark, "daily-log"))
    found = daily.daily_findings(read_drops(spark, tables_dir))
    tables.append("error_log", found)
    return tables.read("error_log", f"batch_day date, {LOG_SCHEMA}")
