"""The load job: stage, check, log and load, plus report export.

``run_etl`` is the whole daily job over a set of sources: clean every entity,
replace the staging tables, run the quality checks on the staged data, append
the findings to the error log, and load the star schema.  Every step reads what
the previous one wrote, so the raw sources are parsed once.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning, quality
from tidewater.plans.warehouse import Warehouse
from tidewater.sources import extract, storage
from tidewater.sources.stores import FolderTables, Tables, tables_at

log = logging.getLogger(__name__)

DAY = "batch_day"


@dataclass
class TableCount:
    table_name: str
    row_count: int | None


def stage_tables(spark: SparkSession, cleaned: dict[str, DataFrame], staging: str | Tables,
                 after_write=None) -> list[TableCount]:
    """Replace each staging table ``stg_<entity>`` with its cleaned rows.

    An entity whose cleaned result is empty is not written and its table keeps
    its previous content.  The cleaned rows are persisted (memory, spilling to
    disk) while a one-row probe decides whether they are empty, so the write
    reuses the probe's shuffle output and cached partitions instead of cleaning
    twice; lost blocks are recomputed from lineage.  A write error fails the job.
    """
    out, tables = [], tables_at(spark, staging)
    for entity, df in cleaned.items():
        target = f"stg_{entity}"
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if kept.isEmpty():
                held = tables.read(target, cleaning.CLEAN_SCHEMAS[entity]).count() if tables.exists(target) else 0
                out.append(TableCount(target, held))
                continue
            obs = Observation(f"stage_{entity}_{uuid.uuid4().hex[:8]}")
            tables.replace(target, kept.observe(obs, F.count(F.lit(1)).alias("n")))
            n = int(obs.get["n"])
        finally:
            kept.unpersist()
        if after_write is not None:
            after_write(target)
        out.append(TableCount(target, n))
    return out


def append_staged_days(spark: SparkSession, drops: dict[str, DataFrame], staging: str | FolderTables) -> DataFrame:
    """Keep the cleaned rows of every delivery day: (table_name, batch_day, row_count).

    Each day's rows are cleaned on their own and become that day's part of the table
    ``stg_<entity>``.  Other days stay as they are, and a day that is loaded again replaces
    its own part, so its rows don't double.  A day without cleaned rows adds none.  The
    result covers the days of ``drops``.  A write error fails the job.
    """
    tables, counts = tables_at(spark, staging), None
    for entity, raw in drops.items():
        name = f"stg_{entity}"
        cleaned = cleaning.CLEANERS[entity](raw, per=(DAY,), whole=True)
        tables.replace_parts(name, cleaned.hint("rebalance", DAY), DAY)
        days = raw.select(DAY).distinct()
        part = tables.read(name, f"{cleaning.CLEAN_SCHEMAS[entity]}, {DAY} date").join(days, DAY, "left_semi").groupBy(
            F.lit(name).alias("table_name"), DAY).agg(F.count(F.lit(1)).alias("row_count"))
        counts = part if counts is None else counts.unionByName(part)
    return counts


def read_staged(spark: SparkSession, staging: str | Tables, entities=cleaning.ENTITY_NAMES) -> dict[str, DataFrame]:
    """The staging tables that exist, by entity."""
    tables = tables_at(spark, staging)
    return {e: tables.read(f"stg_{e}", cleaning.CLEAN_SCHEMAS[e]) for e in entities if tables.exists(f"stg_{e}")}


def log_findings(spark: SparkSession, staged: dict[str, DataFrame], tables: str | Tables, run_time: datetime,
                 after_write=None) -> int:
    """Run the checks over the staged tables and append the findings to the table ``error_log``.

    Returns the number of findings appended.  A failed log write is reported
    and does not fail the load; it returns 0.
    """
    findings = quality.staged_findings(staged)
    if findings is None:
        return 0
    rows = quality.log_rows(findings, run_time)
    obs = Observation(f"error_log_{uuid.uuid4().hex[:8]}")
    try:
        tables_at(spark, tables).append("error_log", rows.observe(obs, F.count(F.lit(1)).alias("n")))
    except Exception as exc:  # the load goes on without its log
        log.error("error log write failed: %s", exc)
        return 0
    if after_write is not None:
        after_write("error_log")
    return int(obs.get["n"])


def run_etl(
    spark: SparkSession,
    sources: dict[str, DataFrame | None],
    staging: str | Tables,
    warehouse: str | Tables,
    run_time: datetime,
    after_write=None,
    run_id: str | None = None,
    log_tables: str | Tables | None = None,
) -> list[TableCount]:
    """Extract, clean, stage, check, log and load one set of sources.

    ``sources`` maps entity names to their raw rows; a missing (None) or empty
    source is skipped and its staging table is left as it was.  When no source
    has rows the job stops before staging and writes nothing.  ``after_write``
    is called with a table name after every write.  ``staging`` and ``warehouse``
    are folders or catalog schemas; the error log is kept with the warehouse
    unless ``log_tables`` names another place.
    """
    present = {e: df for e, df in sources.items() if df is not None and not df.isEmpty()}
    if not present:
        raise NoSourceLoaded("no source could be read; nothing was staged")
    staged_counts = stage_tables(spark, cleaning.clean_all(present, whole=True), staging, after_write)
    staged = read_staged(spark, staging)
    wh = Warehouse(spark, warehouse, after_write)
    wh.ensure_tables()
    logged = log_findings(spark, staged, log_tables or wh.tables, run_time, after_write)
    loads = wh.load(spark, staged, now=run_time, run_id=run_id or run_time.isoformat())
    return staged_counts + [TableCount("error_log", logged)] + [
        TableCount(r.table_name, r.rows_inserted) for r in loads]


class NoSourceLoaded(RuntimeError):
    """Raised when a run finds no readable, non-empty source."""


def run_etl_from_folder(spark: SparkSession, folder: str, staging_dir: str, warehouse_dir: str,
                        run_time: datetime, after_write=None) -> list[TableCount]:
    """The load job over one delivery folder of source files (see ``sources.extract``).

    Missing, unreadable and empty files are skipped; with none readable the job
    stops before staging.
    """
    sources, _report = extract.extract_sources(spark, folder)
    if not sources:
        raise NoSourceLoaded(f"no source in {folder} could be read; nothing was staged")
    return run_etl(spark, sources, staging_dir, warehouse_dir, run_time, after_write)


def counts_frame(spark: SparkSession, counts: list[TableCount], value: str = "row_count") -> DataFrame:
    return spark.createDataFrame([(c.table_name, c.row_count) for c in counts], f"table_name string, {value} bigint")


def export_reports(
    spark: SparkSession,
    reports: dict[str, Callable[[], DataFrame]],
    output_dir: str,
) -> DataFrame:
    """Run reports in order and write each non-empty result as CSV with a header.

    Each report gets its own output folder of UTF-8 parts; a sorted report's
    parts are numbered in sort order, so reading them by name keeps it.  The
    rows are counted by an observation of the write; an empty report leaves no
    output (the folder this run created is removed) and reports 0.  A failing
    report is reported with a null count and the others still run.
    """
    rows = []
    for name, build in reports.items():
        path = f"{output_dir.rstrip('/')}/{name}"
        try:
            df = build()
            obs = Observation(f"report_{name}_{uuid.uuid4().hex[:8]}")
            writer = df.observe(obs, F.count(F.lit(1)).alias("n"))
            writer.write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
            n = int(obs.get["n"])
            if n == 0:
                storage.remove_own(spark, path)
            rows.append((name, n))
        except Exception as exc:
            log.error("report %s failed: %s", name, exc)
            rows.append((name, None))
    return spark.createDataFrame(rows, "report string, rows_written bigint")
