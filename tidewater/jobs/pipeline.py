"""Jobs that write: staging, error log, warehouse load, the whole load job, report export.

Each job writes into a fresh folder under the session's shared checkpoint folder
(or into folders the caller passes) and returns what it wrote.
"""

from __future__ import annotations

import logging
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.jobs import listening
from tidewater.operators import cleaning, quarantine
from tidewater.plans import etl, sales_reports
from tidewater.plans.warehouse import LOAD_ORDER, Warehouse, results_frame
from tidewater.sources.stores import CatalogTables, FolderTables
from tidewater.sources.tables import fresh_dir, read_drop

log = logging.getLogger(__name__)

# Run time stamped on error-log rows when the caller gives none.
DEFAULT_RUN_TIME = datetime(2026, 1, 1)


def stage_tables(spark: SparkSession, tables_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Replace the five staging tables with the cleaned drops; rows held per table."""
    staging_dir = staging_dir or fresh_dir(spark, "staging")
    cleaned = cleaning.clean_all({e: read_drop(spark, tables_dir, e) for e in cleaning.ENTITY_NAMES}, whole=True)
    return etl.counts_frame(spark, etl.stage_tables(spark, cleaned, staging_dir))


def _staged(spark: SparkSession, tables_dir: str) -> tuple[str, dict[str, DataFrame]]:
    staging_dir = fresh_dir(spark, "staging")
    stage_tables(spark, tables_dir, staging_dir)
    return staging_dir, etl.read_staged(spark, staging_dir)


def dq_error_log(spark: SparkSession, tables_dir: str, run_time: datetime = DEFAULT_RUN_TIME,
                 warehouse_dir: str | None = None) -> DataFrame:
    """Check the staged tables as the load job does and append the findings to the
    error log; returns the log rows this run appended."""
    _, staged = _staged(spark, tables_dir)
    wh = Warehouse(spark, warehouse_dir or fresh_dir(spark, "warehouse"))
    etl.log_findings(spark, staged, wh.tables, run_time)
    return wh.table("error_log").where(F.col("error_timestamp") == F.lit(run_time).cast("timestamp_ntz"))


def load_warehouse(spark: SparkSession, tables_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load placeholders, dimensions and facts from freshly staged drops into an
    empty warehouse; rows inserted per table."""
    _, staged = _staged(spark, tables_dir)
    wh = Warehouse(spark, warehouse_dir or fresh_dir(spark, "warehouse"))
    return results_frame(spark, wh.load(spark, staged, now=DEFAULT_RUN_TIME))


def run_etl(spark: SparkSession, tables_dir: str, run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The whole load job over the complete drops into an empty warehouse and log."""
    sources = {e: read_drop(spark, tables_dir, e) for e in cleaning.ENTITY_NAMES}
    counts = etl.run_etl(spark, sources, fresh_dir(spark, "staging"), fresh_dir(spark, "warehouse"), run_time)
    return etl.counts_frame(spark, counts)


def load_catalog_tables(spark: SparkSession, tables_dir: str, formats: tuple[str, ...] = ("parquet", "orc"),
                        run_time: datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The whole load job into named catalog tables, once for each storage format.

    Every run has two schemas of its own, for staging and for the warehouse, so it starts
    from no tables.  Returns the rows found when the tables are read back by name.
    """
    sources = {e: read_drop(spark, tables_dir, e) for e in cleaning.ENTITY_NAMES}
    rows = None
    for storage_format in formats:
        place = fresh_dir(spark, "catalog")
        tag = place.rsplit("-", 1)[1]
        stores = {name: CatalogTables(spark, f"{name}_{storage_format}_{tag}", storage_format, f"{place}/{name}")
                  for name in ("staging", "dwh")}
        etl.run_etl(spark, sources, stores["staging"], stores["dwh"], run_time, log_tables=stores["staging"])
        for schema, names in (("staging", [f"stg_{e}" for e in cleaning.ENTITY_NAMES] + ["error_log"]), ("dwh", LOAD_ORDER)):
            for name in names:
                part = stores[schema].read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(storage_format).alias("storage_format"), F.lit(schema).alias("schema_name"),
                    F.lit(name).alias("table_name"), "row_count")
                rows = part if rows is None else rows.unionByName(part)
    return rows


def quarantine_rejects(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write every delivered row that cleaning drops to the table ``quarantine``, with the reason.

    Numbers in kept rows that are too large for their columns are counted in the job's log.
    """
    tables = FolderTables(spark, quarantine_dir or fresh_dir(spark, "quarantine"))
    for entity in cleaning.ENTITY_NAMES:
        fates = quarantine.row_fates(read_drop(spark, tables_dir, entity), entity)
        seen = Observation(f"fates_{uuid.uuid4().hex[:8]}")
        kept_oversized = F.sum(F.when(F.col("reason").isNull(), F.col("oversized"))).alias("n")
        rejects = fates.observe(seen, kept_oversized).where(F.col("reason").isNotNull())
        tables.append("quarantine", rejects.select(F.lit(entity).alias("entity"), "line_no", "reason", "raw_data"))
        log.info("%s: %s numbers in kept rows are too large for their columns", entity, seen.get["n"] or 0)
    return tables.read("quarantine", "entity string, line_no bigint, reason string, raw_data string")


LISTENING_REPORTS = ["top_album_in_genre", "top_artist_by_hits", "top_collab_album", "monthly_listens",
                     "genre_by_region"]


def export_reports(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the warehouse, then write the ten reports as CSV; rows written per report."""
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"))
    _, staged = _staged(spark, tables_dir)
    wh.load(spark, staged, now=DEFAULT_RUN_TIME)
    t = wh.table
    reports = {
        "top_customers": lambda: sales_reports.top_customers(t("fact_order"), t("dim_customer")),
        "monthly_revenue": lambda: sales_reports.monthly_revenue(t("fact_order"), t("dim_date")),
        "top_products": lambda: sales_reports.top_products(t("fact_order"), t("dim_product")),
        "top_customers_last_activity": lambda: sales_reports.top_customers_last_activity(
            t("fact_order"), t("fact_event")),
        "customers_without_orders": lambda: sales_reports.customers_without_orders(
            t("dim_customer"), t("fact_order")),
    }
    for name in LISTENING_REPORTS:
        reports[name] = (lambda job: lambda: job(spark, tables_dir))(getattr(listening, name))
    return etl.export_reports(spark, reports, output_dir or fresh_dir(spark, "reports"))

