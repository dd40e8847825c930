"""The insert-only star schema: three dimensions, three facts, load marks.

The pure builders turn staged (cleaned) entities into the rows a load inserts.
``Warehouse`` keeps the tables below a folder or in a catalog schema and performs the load:
rows are inserted only for keys the target lacks (an anti join against the target), data
is written before the table's mark moves, and a rerun inserts nothing.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.calendar import calendar_columns
from tidewater.operators.quality import LOG_SCHEMA
from tidewater.sources.stores import Tables, tables_at


UNKNOWN = "UNKNOWN"
# Partition column of every warehouse table: the run that inserted the row.
LOAD_RUN = "load_run"
INITIAL_MARK = datetime(1900, 1, 1)

SCHEMAS = {
    "dim_customer": "customer_id string, full_name string, email string, city string, created_at timestamp_ntz",
    "dim_product": "product_id string, product_name string, category string, price decimal(10,2), "
    "currency string, is_active boolean",
    "dim_date": "date_id date, year int, quarter int, month int, day int, day_of_week int, "
    "day_name string, month_name string",
    "fact_order": "order_id string, customer_id string, product_id string, date_id date, quantity int, "
    "unit_price decimal(10,2), total_amount decimal(10,2), status string",
    "fact_payment": "payment_id string, order_id string, customer_id string, date_id date, "
    "amount decimal(10,2), currency string, payment_method string",
    "fact_event": "event_id string, customer_id string, product_id string, date_id date, event_type string",
    "etl_control": "table_name string, last_load_date timestamp_ntz, loaded_at timestamp_ntz",
    "error_log": LOG_SCHEMA,
}
KEYS = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_date": "date_id",
    "fact_order": "order_id",
    "fact_payment": "payment_id",
    "fact_event": "event_id",
}
# Load order: placeholders and dimensions before the facts that point to them.
LOAD_ORDER = ["dim_customer", "dim_product", "dim_date", "fact_order", "fact_payment", "fact_event"]
# Tables whose loads are limited by a time mark, and the staged time they use.
MARKED = {
    "dim_customer": ("customers", "created_at"),
    "fact_order": ("orders", "order_timestamp"),
    "fact_payment": ("payments", "payment_timestamp"),
    "fact_event": ("events", "event_timestamp"),
}


def _columns(name: str) -> list[str]:
    # Split on commas outside parentheses: decimal(10,2) holds one.
    return [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", SCHEMAS[name])]


def placeholder_customer(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(UNKNOWN, "Unknown Customer", None, None, None)], SCHEMAS["dim_customer"])


def placeholder_product(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(UNKNOWN, "Unknown Product", None, None, None, None)], SCHEMAS["dim_product"])


def after_mark(df: DataFrame, ts_col: str, mark: datetime | None) -> DataFrame:
    """Rows strictly after the mark; the mark is a literal, so it reaches the scan."""
    if mark is None:
        return df
    return df.where(F.col(ts_col) > F.lit(mark).cast("timestamp_ntz"))


def customer_rows(stg_customers: DataFrame, mark: datetime | None = INITIAL_MARK) -> DataFrame:
    """Dimension rows for staged customers created after the mark; phone is not kept."""
    return after_mark(stg_customers, "created_at", mark).select(*_columns("dim_customer"))


def product_rows(stg_products: DataFrame) -> DataFrame:
    """Dimension rows for staged products; price rounded half away from zero.

    A price that does not fit decimal(10,2) fails the job (ANSI cast).
    """
    return stg_products.select(
        "product_id", "product_name", "category",
        F.col("price").cast("decimal(10,2)").alias("price"), "currency", "is_active",
    )


def date_rows(*staged_times: tuple[DataFrame, str]) -> DataFrame:
    """One row per distinct calendar date seen in the staged times."""
    dates = None
    for df, col in staged_times:
        part = df.select(F.to_date(F.col(col)).alias("date_id")).where(F.col("date_id").isNotNull())
        # Distinct per source first so each input shrinks before the union.
        part = part.distinct()
        dates = part if dates is None else dates.unionByName(part)
    dates = dates.distinct()
    return dates.select("date_id", *calendar_columns("date_id"))


def resolve_key(df: DataFrame, col: str, keys: DataFrame, key_col: str) -> DataFrame:
    """Keep ``col`` where it is a key of ``keys``, else the placeholder key.

    A left join against the key column only; a null key never matches and maps
    to the placeholder.  Adaptive execution broadcasts the key side when it is
    measured small and splits skewed partitions (a hot customer) otherwise.
    """
    k = keys.select(F.col(key_col).alias("_rk"))
    joined = df.join(k, df[col] == k["_rk"], "left")
    return joined.withColumn(col, F.when(F.col("_rk").isNotNull(), F.col(col)).otherwise(F.lit(UNKNOWN))).drop("_rk")


def order_rows(
    stg_orders: DataFrame,
    customer_keys: DataFrame | None,
    product_keys: DataFrame | None,
    mark: datetime | None = INITIAL_MARK,
) -> DataFrame:
    """Order facts: resolved keys, date, prices to cents, total from the exact price.

    A report that reads neither key may pass None for its dimension and skip
    that join; the key column then holds the staged value.
    """
    o = after_mark(stg_orders, "order_timestamp", mark)
    if customer_keys is not None:
        o = resolve_key(o, "customer_id", customer_keys, "customer_id")
    if product_keys is not None:
        o = resolve_key(o, "product_id", product_keys, "product_id")
    return o.select(
        "order_id", "customer_id", "product_id",
        F.to_date("order_timestamp").alias("date_id"),
        "quantity",
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
        (F.col("quantity") * F.col("unit_price")).cast("decimal(10,2)").alias("total_amount"),
        "status",
    )


def payment_rows(
    stg_payments: DataFrame,
    stg_orders: DataFrame | None,
    customer_keys: DataFrame | None,
    mark: datetime | None = INITIAL_MARK,
) -> DataFrame:
    """Payment facts; the customer is reached through the staged order of the payment.

    A report that doesn't read the customer may pass None for both and skip the joins;
    the column is null then.
    """
    p = after_mark(stg_payments, "payment_timestamp", mark)
    if stg_orders is None:
        p = p.withColumn("customer_id", F.lit(None).cast("string"))
    else:
        order_customer = stg_orders.select(F.col("order_id").alias("_oid"), F.col("customer_id"))
        p = p.join(order_customer, p["order_id"] == order_customer["_oid"], "left").drop("_oid")
        p = resolve_key(p, "customer_id", customer_keys, "customer_id")
    return p.select(
        "payment_id", "order_id", "customer_id",
        F.to_date("payment_timestamp").alias("date_id"),
        F.col("amount").cast("decimal(10,2)").alias("amount"),
        "currency", "payment_method",
    )


def event_rows(
    stg_events: DataFrame,
    customer_keys: DataFrame | None,
    product_keys: DataFrame | None,
    mark: datetime | None = INITIAL_MARK,
) -> DataFrame:
    e = after_mark(stg_events, "event_timestamp", mark)
    if customer_keys is not None:
        e = resolve_key(e, "customer_id", customer_keys, "customer_id")
    if product_keys is not None:
        e = resolve_key(e, "product_id", product_keys, "product_id")
    return e.select(
        "event_id", "customer_id", "product_id",
        F.to_date("event_timestamp").alias("date_id"), "event_type",
    )


def staged_orders(spark: SparkSession, staged: dict[str, DataFrame]) -> DataFrame:
    """The staged orders, or none at all when no order was delivered yet.

    Payments load either way; one whose order is missing gets the UNKNOWN customer.
    """
    return staged.get("orders") or spark.createDataFrame([], "order_id string, customer_id string")


def build_star(spark: SparkSession, staged: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The warehouse one full load produces from empty, as DataFrames (no writes).

    Placeholders win over a staged key equal to the placeholder key, as an
    insert-if-absent after the placeholder would.
    """
    cust = placeholder_customer(spark).unionByName(
        customer_rows(staged["customers"]).where(F.col("customer_id") != UNKNOWN))
    prod = placeholder_product(spark).unionByName(
        product_rows(staged["products"]).where(F.col("product_id") != UNKNOWN))
    out = {"dim_customer": cust, "dim_product": prod}
    times = [(staged[e], MARKED_TIME[e]) for e in ("orders", "payments", "events") if e in staged]
    if times:
        out["dim_date"] = date_rows(*times)
    if "orders" in staged:
        out["fact_order"] = order_rows(staged["orders"], cust, prod)
    if "payments" in staged:
        out["fact_payment"] = payment_rows(staged["payments"], staged_orders(spark, staged), cust)
    if "events" in staged:
        out["fact_event"] = event_rows(staged["events"], cust, prod)
    return out


MARKED_TIME = {"customers": "created_at", "orders": "order_timestamp",
               "payments": "payment_timestamp", "events": "event_timestamp"}


def new_run_id() -> str:
    return f"load-{uuid.uuid4().hex[:12]}"


@dataclass
class LoadResult:
    table_name: str
    rows_inserted: int


class Warehouse:
    """The star schema with insert-if-absent loads and load marks.

    ``place`` is a folder, or the tables of a catalog schema.
    """

    def __init__(self, spark: SparkSession, place: str | Tables, after_write=None):
        self.spark = spark
        self.tables = tables_at(spark, place)
        # Called with a table name after every write; lets a caller stop a load
        # at any point (a failing hook fails the load there).
        self.after_write = after_write

    def _wrote(self, name: str) -> None:
        if self.after_write is not None:
            self.after_write(name)

    def run_column(self, name: str) -> str | None:
        """The column that files a table's rows by run, where the store keeps one."""
        return LOAD_RUN if name in KEYS and self.tables.keeps_runs else None

    def ensure_tables(self) -> None:
        """Create every missing table with its declared schema; existing ones stay as they are.

        The error log is created by the first run that writes to it.
        """
        for name in SCHEMAS:
            if name != "error_log" and not self.tables.exists(name):
                run = self.run_column(name)
                empty = self.spark.createDataFrame([], SCHEMAS[name] + (f", {run} string" if run else ""))
                self.tables.create(name, empty, run)

    def table(self, name: str, with_run: bool = False) -> DataFrame:
        """The table as stored now (a fresh file listing on every call)."""
        schema = SCHEMAS[name] + (f", {LOAD_RUN} string" if self.run_column(name) else "")
        cols = _columns(name) + ([LOAD_RUN] if with_run else [])
        stored = self.tables.read(name, schema) if self.tables.exists(name) else self.spark.createDataFrame([], schema)
        return stored.select(*cols)

    def insert_if_absent(self, name: str, rows: DataFrame, run_id: str | None = None) -> int:
        """Append rows whose key the table lacks; returns the number appended.

        Rows land in the table's ``load_run`` partition of this run, so a run can
        later tell which rows it inserted, also across a restart.  The new rows
        are counted by an observation of the write itself, so the anti join
        against the target is evaluated once, before the append.
        """
        key, run = KEYS[name], self.run_column(name)
        present = self.table(name).select(key)
        new = rows.select(*_columns(name)).join(present, key, "left_anti").select(*_columns(name))
        if run:
            new = new.withColumn(run, F.lit(run_id or new_run_id()))
        obs = Observation(f"insert_{name}_{uuid.uuid4().hex[:8]}")
        self.tables.append(name, new.observe(obs, F.count(F.lit(1)).alias("n")), run)
        self._wrote(name)
        return int(obs.get["n"])

    def inserted_by(self, name: str, run_id: str) -> int:
        """Rows the given run inserted (its partition only), placeholders not counted.

        A store that doesn't file rows by run gives 0.
        """
        if not self.run_column(name):
            return 0
        rows = self.table(name, with_run=True).where(F.col(LOAD_RUN) == run_id)
        return rows.where(F.col(KEYS[name]).cast("string") != UNKNOWN).count()

    def mark(self, name: str) -> datetime:
        ctl = self.table("etl_control").where(F.col("table_name") == name)
        row = ctl.agg(F.max("last_load_date").alias("m")).first()
        return row["m"] if row and row["m"] is not None else INITIAL_MARK

    def set_mark(self, name: str, ts: datetime, loaded_at: datetime | None = None) -> None:
        row = [(name, ts, loaded_at or datetime.now())]
        self.tables.append("etl_control", self.spark.createDataFrame(row, SCHEMAS["etl_control"]))
        self._wrote(f"mark:{name}")

    def load(self, spark: SparkSession, staged: dict[str, DataFrame], now: datetime | None = None,
             run_id: str | None = None) -> list[LoadResult]:
        """Placeholders, then dimensions, then facts, from the staged tables.

        Each marked table loads only rows after its mark; after the run inserted
        rows the mark moves to the greatest staged time after the old mark.
        Data is always written before its mark, and whether the run inserted
        rows is read back from the run's own partition, so a load stopped at
        any point and started again with the same ``run_id`` ends exactly as an
        uninterrupted run would.  Without a ``run_id`` each load is a run of its own;
        one stopped between a table's data and its mark then leaves the old mark, and
        the next load looks at those rows again.  The same holds for catalog tables,
        which aren't filed by run.
        """
        run_id = run_id or new_run_id()
        self.ensure_tables()
        results: list[LoadResult] = []
        seeded = {
            "dim_customer": self.insert_if_absent("dim_customer", placeholder_customer(spark), run_id),
            "dim_product": self.insert_if_absent("dim_product", placeholder_product(spark), run_id),
        }

        def marked_load(name: str, build) -> None:
            entity, ts_col = MARKED[name]
            if entity not in staged:
                results.append(LoadResult(name, 0))
                return
            mark = self.mark(name)
            n = self.insert_if_absent(name, build(mark), run_id)
            if n > 0 or self.inserted_by(name, run_id) > 0:
                newest = after_mark(staged[entity], ts_col, mark).agg(F.max(ts_col).alias("m")).first()["m"]
                if newest is not None:
                    self.set_mark(name, newest)
            results.append(LoadResult(name, n))

        marked_load("dim_customer", lambda m: customer_rows(staged["customers"], m))
        if "products" in staged:
            n = self.insert_if_absent("dim_product", product_rows(staged["products"]), run_id)
            # The product dimension has no time mark; its mark records the load time.
            self.set_mark("dim_product", now or datetime.now())
            results.append(LoadResult("dim_product", n))
        else:
            results.append(LoadResult("dim_product", 0))
        times = [(staged[e], MARKED_TIME[e]) for e in ("orders", "payments", "events") if e in staged]
        n = self.insert_if_absent("dim_date", date_rows(*times), run_id) if times else 0
        results.append(LoadResult("dim_date", n))
        customers = self.table("dim_customer")
        products = self.table("dim_product")
        marked_load("fact_order", lambda m: order_rows(staged["orders"], customers, products, m))
        orders = staged_orders(spark, staged)
        marked_load("fact_payment", lambda m: payment_rows(staged["payments"], orders, customers, m))
        marked_load("fact_event", lambda m: event_rows(staged["events"], customers, products, m))
        # The placeholders count as inserted dimension rows of the load that seeds them.
        return [LoadResult(r.table_name, r.rows_inserted + seeded.get(r.table_name, 0)) for r in results]


def results_frame(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    return spark.createDataFrame([(r.table_name, r.rows_inserted) for r in results],
                                 "table_name string, rows_inserted bigint")
