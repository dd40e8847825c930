"""Repair a daily-loaded warehouse: add late rows and relink facts to late dimension rows.

A daily load never looks back: rows at or before a table's mark are skipped, and a fact
whose customer arrives later keeps the placeholder.  The repair ignores the marks.  It
writes new versions of the tables beside the old ones and switches to all of them in one
step, so readers never see half a repair.  A stopped repair leaves the old tables in use
and can be run again; a second repair finds nothing to change.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.dedup import first_per_key
from tidewater.plans.daily import DAY, ReplayResult
from tidewater.plans.warehouse import (
    KEYS,
    LOAD_RUN,
    UNKNOWN,
    Warehouse,
    customer_rows,
    date_rows,
    event_rows,
    new_run_id,
    order_rows,
    payment_rows,
)

log = logging.getLogger(__name__)

# Keys of each fact that the repair may relink.
LINKS = {"fact_order": ("customer_id", "product_id"), "fact_payment": ("customer_id",),
         "fact_event": ("customer_id", "product_id")}


def merge_facts(stored: DataFrame, rebuilt: DataFrame, key: str, links: tuple[str, ...], run_id: str) -> DataFrame:
    """Stored facts with their placeholders resolved anew, and the facts they lack.

    ``change`` tells what happened to a row: 'added', 'relinked' or null.  Apart from its
    placeholders a stored fact stays as it is.
    """
    old = stored.select(F.col(key).alias("_old"), F.struct("*").alias("old"))
    new = rebuilt.select(F.col(key).alias("_new"), F.struct("*").alias("new"))
    both = old.join(new, F.col("_old") == F.col("_new"), "full")
    added = F.col("_old").isNull()
    columns, relinked = [], F.lit(False)
    for c in rebuilt.columns:
        value = F.when(added, F.col(f"new.{c}"))
        if c in links:
            found = (F.col(f"old.{c}") == UNKNOWN) & (F.col(f"new.{c}") != UNKNOWN)
            value, relinked = value.when(found, F.col(f"new.{c}")), relinked | F.coalesce(found, F.lit(False))
        columns.append(value.otherwise(F.col(f"old.{c}")).alias(c))
    change = F.when(added, "added").when(relinked, "relinked")
    return both.select(*columns, F.coalesce(f"old.{LOAD_RUN}", F.lit(run_id)).alias(LOAD_RUN), change.alias("change"))


def repair(wh: Warehouse, history: ReplayResult) -> DataFrame:
    """Repair the warehouse by the cleaned rows of all its delivery days; the facts changed.

    ``history`` is the replay of the days that the warehouse was loaded from, so every
    loaded fact is known with the cleaned row it came from.  Returns (table_name,
    record_id, change, customer_id, product_id) for each fact added or relinked.
    """
    tables, run_id = wh.tables, new_run_id()
    versions = {}

    def store(name: str, rows: DataFrame) -> DataFrame:
        versions[name] = tables.write_version(name, rows, LOAD_RUN)
        return tables.read_version(versions[name])

    known = wh.table("dim_customer", with_run=True)
    dated = history.daily["customers"].where(F.col("created_at").isNotNull())
    late = customer_rows(first_per_key(dated, "customer_id", order=DAY), None).join(
        known.select("customer_id"), "customer_id", "left_anti")
    customers = store("dim_customer", known.unionByName(late.withColumn(LOAD_RUN, F.lit(run_id))))
    products = wh.table("dim_product")

    def merged(table: str, rebuilt: DataFrame) -> DataFrame:
        return store(table, merge_facts(wh.table(table, with_run=True), rebuilt, KEYS[table], LINKS[table], run_id))

    orders = merged("fact_order", order_rows(history.origins["fact_order"], customers, products, None))
    # A payment follows its order, which may just have been added or relinked.
    payments = merged("fact_payment", payment_rows(history.origins["fact_payment"], orders, customers, None))
    events = merged("fact_event", event_rows(history.origins["fact_event"], customers, products, None))

    dates = wh.table("dim_date", with_run=True)
    seen = date_rows(*[(facts.where("change = 'added'").withColumn("at", F.col("date_id").cast("timestamp_ntz")), "at")
                       for facts in (orders, payments, events)])
    store("dim_date", dates.unionByName(
        seen.join(dates.select("date_id"), "date_id", "left_anti").withColumn(LOAD_RUN, F.lit(run_id))))
    tables.switch(versions)
    log.info("repair %s switched to %s", run_id, versions)

    changes = None
    for table, facts in (("fact_order", orders), ("fact_payment", payments), ("fact_event", events)):
        product = F.col("product_id") if "product_id" in LINKS[table] else F.lit(None).cast("string").alias("product_id")
        part = facts.where(F.col("change").isNotNull()).select(
            F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("record_id"), "change", "customer_id", product)
        changes = part if changes is None else changes.unionByName(part)
    return changes
