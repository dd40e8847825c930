"""Daily incremental loading: one load run per delivery day, and its exact replay.

``run_day`` is the production job: it runs the whole load job (stage, check,
log, load) over one delivery day's rows, into a warehouse that persists its
marks between runs.  It is safe to stop at any write and start again.

``replay`` computes, in one set-based pass, the warehouse that running
``run_day`` once per delivery day in ascending day order produces.  It is what
a backfill or a catch-up over many days runs: the cost is a few shuffles of the
drops instead of one job per day.  The day-by-day dependency of a run on the
previous runs is only through each table's time mark and the keys already
present, and it is resolved as follows.

For one marked table, let M[d] be the greatest staged time of day d.  A run
inserts on day d exactly when some staged row is after the mark and its key is
absent; the mark then becomes M[d].  Assuming that every day with a row after
the mark inserts gives marks that are a running maximum; a distributed pass
then finds each key's first day with a row after the mark (its insertion) and
checks the assumption day by day.  At the first day where it fails (every row
after the mark was a key already inserted), the day is marked as not inserting
and the marks are recomputed.  Days before the first failure are exact, so
each pass fixes at least one day; in practice one or two passes suffice.  The
per-day tables hold one row per delivery day, a size set by the calendar and
not by the data, so they are broadcast and looped over on the driver.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import cleaning, quality
from tidewater.operators.dedup import first_per_key
from tidewater.plans import etl
from tidewater.plans.warehouse import (
    INITIAL_MARK,
    KEYS,
    LOAD_ORDER,
    UNKNOWN,
    Warehouse,
    date_rows,
    placeholder_customer,
    placeholder_product,
    product_rows,
)
from tidewater.sources.stores import FolderTables
from tidewater.sources.tables import fresh_dir

log = logging.getLogger(__name__)

DAY = etl.DAY
# Keys present before the replayed days count as loaded on this day.
BEFORE_ALL = date(1900, 1, 1)
MARKED_TABLES = {
    "dim_customer": ("customers", "customer_id", "created_at"),
    "fact_order": ("orders", "order_id", "order_timestamp"),
    "fact_payment": ("payments", "payment_id", "payment_timestamp"),
    "fact_event": ("events", "event_id", "event_timestamp"),
}


def delivery_days(drops: dict[str, DataFrame]) -> list[date]:
    """The distinct delivery days of the drops, ascending (one per calendar day)."""
    days = None
    for df in drops.values():
        d = df.select(DAY).distinct()
        days = d if days is None else days.unionByName(d)
    return sorted(r[0] for r in days.distinct().collect())


def daily_clean(drops: dict[str, DataFrame], whole: bool = False) -> dict[str, DataFrame]:
    """Every entity cleaned per delivery day, as each day's run stages it.

    ``whole`` suits callers that use every column (see ``first_per_key``).
    """
    return {e: cleaning.CLEANERS[e](df, per=(DAY,), whole=whole) for e, df in drops.items()}


@dataclass
class StartState:
    """What the warehouse holds before the first replayed day."""

    marks: dict[str, datetime]
    keys: dict[str, DataFrame]
    staged_orders: DataFrame | None = None

    @staticmethod
    def empty(spark: SparkSession) -> StartState:
        keys = {name: spark.range(0).select(F.lit(None).cast("date" if name == "dim_date" else "string").alias(key))
                for name, key in KEYS.items()}
        # The first run seeds the placeholders before any dimension row.  Spark knows the size
        # of a range, unlike that of local rows, so it can broadcast small dimensions.
        keys["dim_customer"] = spark.range(1).select(F.lit(UNKNOWN).alias("customer_id"))
        keys["dim_product"] = spark.range(1).select(F.lit(UNKNOWN).alias("product_id"))
        return StartState({t: INITIAL_MARK for t in MARKED_TABLES}, keys, None)

    @staticmethod
    def from_warehouse(wh: Warehouse, staging_dir: str | None = None) -> StartState:
        keys = {name: wh.table(name).select(key) for name, key in KEYS.items()}
        marks = {t: wh.mark(t) for t in MARKED_TABLES}
        staged = etl.read_staged(wh.spark, staging_dir, ("orders",)).get("orders") if staging_dir else None
        return StartState(marks, keys, staged)


@dataclass
class ReplayResult:
    """Rows each table gains (with the day that loads them) and the marks per day."""

    rows: dict[str, DataFrame]
    day_marks: dict[str, list[tuple[date, datetime, datetime]]]
    final_marks: dict[str, datetime]
    daily: dict[str, DataFrame] = field(default_factory=dict)
    # One cleaned row, with its day, for each id of a fact: the loaded one, else that of its first day.
    origins: dict[str, DataFrame] = field(default_factory=dict)
    # Every delivery day with raw rows, cleaned to nothing or not: each one runs.
    run_days: list[date] = field(default_factory=list)


def replay_marked(spark: SparkSession, rows: DataFrame, key: str, ts: str, start_mark: datetime,
                  present: DataFrame | None, max_passes: int | None = None) -> tuple[DataFrame, list]:
    """Rows a marked table inserts over the replayed days, and each day's marks.

    ``rows`` are per-day cleaned rows (one per key and day).  Returns (the
    inserted rows, each on the day that inserts it; [(day, mark before, mark
    after)]).
    """
    day_max = {r[0]: r[1] for r in rows.groupBy(DAY).agg(F.max(ts).alias("m")).collect()}
    days = sorted(day_max)
    candidates = rows if present is None else rows.join(present.select(key), key, "left_anti")
    blocked: set[date] = set()
    passes = 0
    while True:
        passes += 1
        marks, m = [], start_mark
        for d in days:
            before, top = m, day_max[d]
            if top is not None and top > m and d not in blocked:
                m = top
            marks.append((d, before, m))
        mark_df = spark.createDataFrame([(d, b) for d, b, _ in marks], f"{DAY} date, _mark timestamp_ntz")
        passing = candidates.join(F.broadcast(mark_df), DAY).where(F.col(ts) > F.col("_mark")).drop("_mark")
        inserted = first_per_key(passing, key, order=DAY)
        inserting_days = {r[0] for r in inserted.select(DAY).distinct().collect()}
        above_mark = {d for d, b, _ in marks if day_max[d] is not None and day_max[d] > b}
        found = above_mark - inserting_days
        if found == blocked:
            log.info("replay of %s settled after %d pass(es)", key, passes)
            return inserted, marks
        if max_passes is not None and passes >= max_passes:
            raise RuntimeError(f"replay of {key} did not settle in {max_passes} passes")
        first_wrong = min(found ^ blocked)
        blocked = {d for d in found if d <= first_wrong}


def _stored(rows: DataFrame, label: str) -> DataFrame:
    """The rows, written once for all later uses."""
    spark = rows.sparkSession
    path = fresh_dir(spark, label)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def fact_origins(rows: DataFrame, key: str, ts: str, marks: list, present: DataFrame) -> DataFrame:
    """The row of every key that a replayed load inserts, or its first day's row, marked ``late``.

    ``rows`` and ``marks`` are those of ``replay_marked``.  Rows after their day's mark go
    before all others, so one aggregate finds both kinds.
    """
    mark_df = rows.sparkSession.createDataFrame([(d, b) for d, b, _ in marks], f"{DAY} date, _mark timestamp_ntz")
    known = present.select(key).distinct().withColumn("_known", F.lit(True))
    late = F.col("_known").isNotNull() | ~F.coalesce(F.col(ts) > F.col("_mark"), F.lit(False))
    judged = rows.join(F.broadcast(mark_df), DAY).join(known, key, "left").withColumn("late", late)
    rest = [c for c in rows.columns if c not in (key, DAY)]
    first = judged.groupBy(key).agg(F.min(F.struct("late", DAY, *rest)).alias("_first"))
    return first.select(key, "_first.*").select(*rows.columns, "late")


def _known_since(present: DataFrame, key: str, inserted: DataFrame | None) -> DataFrame:
    """Each dimension key with the day from which loads can resolve it."""
    known = present.select(key, F.lit(BEFORE_ALL).alias("_since"))
    if inserted is not None:
        known = known.unionByName(inserted.select(key, F.col(DAY).alias("_since")))
    return known


def _resolve_as_of(df: DataFrame, col: str, known: DataFrame, key: str) -> DataFrame:
    """``col`` if its key was in the dimension on the row's load day, else the placeholder."""
    k = known.select(F.col(key).alias("_rk"), "_since")
    joined = df.join(k, (df[col] == k["_rk"]) & (k["_since"] <= df[DAY]), "left")
    return joined.withColumn(col, F.when(F.col("_rk").isNotNull(), F.col(col)).otherwise(F.lit(UNKNOWN))).drop(
        "_rk", "_since")


def _staging_day_map(spark: SparkSession, source_days: list[date], target_days: list[date]) -> DataFrame:
    """For each target day, the latest source day on or before it (or null)."""
    out, i, latest = [], 0, None
    src = sorted(source_days)
    for d in sorted(target_days):
        while i < len(src) and src[i] <= d:
            latest = src[i]
            i += 1
        out.append((d, latest))
    return spark.createDataFrame(out, f"{DAY} date, _staged_day date")


def replay(spark: SparkSession, drops: dict[str, DataFrame], start: StartState | None = None,
           first_day: date | None = None, last_day: date | None = None, keep_origins: bool = False) -> ReplayResult:
    """The rows and marks of one load run per delivery day, days in ascending order.

    With ``keep_origins`` the cleaned row behind each fact is stored, so that a load and a
    repair of all days don't look for it again.
    """
    start = start or StartState.empty(spark)
    ranged = {}
    for e, df in drops.items():
        if first_day is not None:
            df = df.where(F.col(DAY) >= F.lit(first_day))
        if last_day is not None:
            df = df.where(F.col(DAY) <= F.lit(last_day))
        ranged[e] = df
    # Each day's cleaned rows are read by several passes, so they are stored once.
    daily = {}
    for e, df in daily_clean(ranged, whole=True).items():
        daily[e] = _stored(df, f"daily-{e}")
    rows: dict[str, DataFrame] = {}
    day_marks, final_marks, behind = {}, {}, {}

    def inserted_facts(table: str) -> DataFrame:
        entity, key, ts = MARKED_TABLES[table]
        inserted, day_marks[table] = replay_marked(
            spark, daily[entity], key, ts, start.marks[table], start.keys[table])
        behind[table] = fact_origins(daily[entity], key, ts, day_marks[table], start.keys[table])
        if not keep_origins:
            return inserted
        behind[table] = _stored(behind[table], f"origins-{table}")
        return behind[table].where("NOT late").drop("late")

    cust, marks = replay_marked(spark, daily["customers"], "customer_id", "created_at",
                                start.marks["dim_customer"], start.keys["dim_customer"])
    day_marks["dim_customer"] = marks
    rows["dim_customer"] = cust.select("customer_id", "full_name", "email", "city", "created_at", DAY)
    customers = _known_since(start.keys["dim_customer"], "customer_id", cust)

    new_products = daily["products"].join(start.keys["dim_product"], "product_id", "left_anti")
    first_products = first_per_key(new_products, "product_id", order=DAY)
    rows["dim_product"] = product_rows(first_products).join(
        first_products.select("product_id", DAY), "product_id")
    products = _known_since(start.keys["dim_product"], "product_id", first_products)

    dated = [(daily[e].select(F.col(c).alias("_t"), DAY), "_t") for e, c in
             (("orders", "order_timestamp"), ("payments", "payment_timestamp"), ("events", "event_timestamp"))]
    first_seen = None
    for df, c in dated:
        part = df.select(F.to_date(c).alias("date_id"), DAY).where(F.col("date_id").isNotNull())
        first_seen = part if first_seen is None else first_seen.unionByName(part)
    first_seen = first_seen.groupBy("date_id").agg(F.min(DAY).alias(DAY)).join(
        start.keys["dim_date"], "date_id", "left_anti")
    rows["dim_date"] = date_rows((first_seen.select(F.col("date_id").cast("timestamp_ntz").alias("_t")), "_t")).join(
        first_seen, "date_id")

    orders = inserted_facts("fact_order")
    o = _resolve_as_of(orders, "customer_id", customers, "customer_id")
    o = _resolve_as_of(o, "product_id", products, "product_id")
    rows["fact_order"] = o.select(
        "order_id", "customer_id", "product_id", F.to_date("order_timestamp").alias("date_id"), "quantity",
        F.col("unit_price").cast("decimal(10,2)").alias("unit_price"),
        (F.col("quantity") * F.col("unit_price")).cast("decimal(10,2)").alias("total_amount"), "status", DAY)

    pays = inserted_facts("fact_payment")
    order_days = [r[0] for r in daily["orders"].select(DAY).distinct().collect()]
    pay_days = [d for d, _, _ in day_marks["fact_payment"]]
    staged_day = _staging_day_map(spark, order_days, pay_days)
    p = pays.join(F.broadcast(staged_day), DAY)
    staged_orders = daily["orders"].select(F.col("order_id").alias("_oid"), F.col(DAY).alias("_oday"),
                                           F.col("customer_id").alias("_cid"))
    p = p.join(staged_orders, (F.col("order_id") == F.col("_oid")) & (F.col("_staged_day") == F.col("_oday")),
               "left").drop("_oid", "_oday")
    if start.staged_orders is not None:
        earlier = start.staged_orders.select(F.col("order_id").alias("_oid0"), F.col("customer_id").alias("_cid0"))
        p = p.join(earlier, (F.col("order_id") == F.col("_oid0")) & F.col("_staged_day").isNull(), "left").withColumn(
            "_cid", F.coalesce("_cid", "_cid0")).drop("_oid0", "_cid0")
    p = p.drop("_staged_day").withColumnRenamed("_cid", "customer_id")
    p = _resolve_as_of(p, "customer_id", customers, "customer_id")
    rows["fact_payment"] = p.select(
        "payment_id", "order_id", "customer_id", F.to_date("payment_timestamp").alias("date_id"),
        F.col("amount").cast("decimal(10,2)").alias("amount"), "currency", "payment_method", DAY)

    events = inserted_facts("fact_event")
    e = _resolve_as_of(events, "customer_id", customers, "customer_id")
    e = _resolve_as_of(e, "product_id", products, "product_id")
    rows["fact_event"] = e.select("event_id", "customer_id", "product_id",
                                  F.to_date("event_timestamp").alias("date_id"), "event_type", DAY)

    for table, marks in day_marks.items():
        final_marks[table] = marks[-1][2] if marks else start.marks[table]
    return ReplayResult(rows, day_marks, final_marks, daily, behind, delivery_days(ranged))


def skipped_late_orders(spark: SparkSession, result: ReplayResult, start: StartState | None = None) -> DataFrame:
    """Staged orders of some day whose id never enters the order facts, with the
    order mark in force on that day."""
    start = start or StartState.empty(spark)
    loaded = result.rows["fact_order"].select("order_id").unionByName(start.keys["fact_order"].select("order_id"))
    marks = spark.createDataFrame([(d, b) for d, b, _ in result.day_marks["fact_order"]],
                                  f"{DAY} date, mark timestamp_ntz")
    staged = result.daily["orders"].join(loaded, "order_id", "left_anti")
    return staged.join(F.broadcast(marks), DAY).select("order_id", DAY, "order_timestamp", "mark")


def marks_by_day(spark: SparkSession, result: ReplayResult) -> DataFrame:
    """Each marked table's mark before and after every delivery day it staged rows."""
    rows = [(table, d, before, after) for table, marks in result.day_marks.items() for d, before, after in marks]
    return spark.createDataFrame(
        rows, f"table_name string, {DAY} date, mark_before timestamp_ntz, mark_after timestamp_ntz")


def replay_error_log(spark: SparkSession, result: ReplayResult) -> DataFrame | None:
    """The error-log rows one run per delivery day appends.

    Each day's run checks the staging in force that day: for every entity, the
    rows of its latest day (up to that one) with cleaned rows.  The per-day table
    of staging days holds one row per delivery day; every finding is computed
    once per pair of staging days it depends on and then copied to the runs that
    see that pair.  Repeated-key and negative-value checks find nothing on
    cleaned staging and are not evaluated.
    """
    daily_rows = result.daily
    entities = [e for e in ("customers", "orders", "payments", "events") if e in daily_rows]
    staged_days = {e: sorted(r[0] for r in daily_rows[e].select(DAY).distinct().collect()) for e in entities}
    run_days = result.run_days
    rows, latest = [], {e: None for e in entities}
    pos = {e: 0 for e in entities}
    for d in run_days:
        for e in entities:
            days = staged_days[e]
            while pos[e] < len(days) and days[pos[e]] <= d:
                latest[e] = days[pos[e]]
                pos[e] += 1
        rows.append((d, *(latest[e] for e in entities)))
    runs = F.broadcast(spark.createDataFrame(rows, f"{DAY} date, " + ", ".join(f"_s_{e} date" for e in entities)))
    run_time = F.col(DAY).cast("timestamp_ntz")

    def per_run(findings: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
        cond = [findings[c] == runs[r] for c, r in on]
        joined = findings.join(runs, cond)
        return quality.log_rows(joined.select(DAY, *quality.FINDING_COLUMNS), run_time)

    def orphans(child_e: str, child_key: str, fk: str, parent_e: str, parent_key: str) -> DataFrame:
        # Each (child staging day, parent staging day) pair is checked once.
        pairs = runs.select(F.col(f"_s_{child_e}").alias("_cs"), F.col(f"_s_{parent_e}").alias("_ps")).where(
            F.col("_cs").isNotNull() & F.col("_ps").isNotNull()).distinct()
        child = daily_rows[child_e].withColumnRenamed(DAY, "_cs").join(F.broadcast(pairs), "_cs")
        parent = daily_rows[parent_e].withColumnRenamed(DAY, "_ps")
        found = quality.orphans(child, child_key, fk, parent, parent_key, f"stg_{child_e}", parent_e,
                                carry=("_cs", "_ps"), match=(("_ps", "_ps"),))
        return per_run(found, [("_cs", f"_s_{child_e}"), ("_ps", f"_s_{parent_e}")])

    parts = []
    if "customers" in daily_rows:
        emails = quality.invalid_emails(daily_rows["customers"].withColumnRenamed(DAY, "_sc"), carry=("_sc",))
        parts.append(per_run(emails, [("_sc", "_s_customers")]))
        if "orders" in daily_rows:
            parts.append(orphans("orders", "order_id", "customer_id", "customers", "customer_id"))
        if "events" in daily_rows:
            parts.append(orphans("events", "event_id", "customer_id", "customers", "customer_id"))
    if "payments" in daily_rows and "orders" in daily_rows:
        parts.append(orphans("payments", "payment_id", "order_id", "orders", "order_id"))
    if not parts:
        return None
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def apply_replay(wh: Warehouse, result: ReplayResult) -> None:
    """Write replayed rows into a warehouse, then the marks: data first, marks second.

    All rows of one replay land in one ``load_run`` partition named after its
    day range.  Applying the same replay again inserts and logs only what is missing.
    A stopped one must not be computed anew from the half-loaded warehouse, where
    later customers are known already; ``catch_up`` keeps the state it started from.
    Into an empty warehouse the placeholders are seeded first, as the first
    day's run seeds them.
    """
    spark = wh.spark
    wh.ensure_tables()
    days = sorted({d for marks in result.day_marks.values() for d, _, _ in marks})
    if not days:
        return
    run_id = f"replay-{days[0]}-{days[-1]}"
    wh.insert_if_absent("dim_customer", placeholder_customer(spark), run_id)
    wh.insert_if_absent("dim_product", placeholder_product(spark), run_id)
    for name in LOAD_ORDER:
        wh.insert_if_absent(name, result.rows[name].drop(DAY), run_id)
    log = replay_error_log(spark, result)
    if log is not None:
        wh.tables.append("error_log", log.join(wh.table("error_log").select("id"), "id", "left_anti"))
    for table, mark in result.final_marks.items():
        if mark != wh.mark(table):
            wh.set_mark(table, mark)


def stage_as_of(spark: SparkSession, result: ReplayResult, staging_dir: str) -> None:
    """Write the staging tables in force after the last replayed day: each
    entity's rows of its latest day with cleaned rows."""
    for entity, df in result.daily.items():
        latest = df.agg(F.max(DAY)).first()[0]
        if latest is None:
            continue
        day_rows = df.where(F.col(DAY) == F.lit(latest)).drop(DAY)
        etl.stage_tables(spark, {entity: day_rows}, staging_dir)


def _saved_state(wh: Warehouse, staging_dir: str, saved: FolderTables) -> StartState:
    """The state of the warehouse when this was first called with ``saved``."""
    marks_schema = "table_name string, mark timestamp_ntz"
    if not saved.exists("complete"):
        now = StartState.from_warehouse(wh, staging_dir)
        for name, keys in now.keys.items():
            saved.replace(name, keys)
        saved.replace("marks", wh.spark.createDataFrame(list(now.marks.items()), marks_schema))
        if now.staged_orders is not None:
            saved.replace("staged_orders", now.staged_orders)
        saved.replace("complete", wh.spark.range(1))
    keys = {name: saved.read(name, f"{key} {'date' if name == 'dim_date' else 'string'}") for name, key in KEYS.items()}
    staged = saved.read("staged_orders", cleaning.CLEAN_SCHEMAS["orders"]) if saved.exists("staged_orders") else None
    return StartState({r[0]: r[1] for r in saved.read("marks", marks_schema).collect()}, keys, staged)


def catch_up(wh: Warehouse, drops: dict[str, DataFrame], staging_dir: str, first_day: date) -> None:
    """Load all delivery days from ``first_day`` on in one run, as a run on each day would have.

    The keys and marks that the warehouse holds at the start are kept beside it, so the run
    may stop after any write and be started again.  Once it has finished, another call for
    the same day changes nothing.
    """
    saved = FolderTables(wh.spark, f"{wh.tables.root}/catch_up_{first_day}")
    if saved.exists("finished"):
        return
    wh.ensure_tables()
    missed = replay(wh.spark, drops, start=_saved_state(wh, staging_dir, saved), first_day=first_day)
    apply_replay(wh, missed)
    stage_as_of(wh.spark, missed, staging_dir)
    saved.replace("finished", wh.spark.range(1))


def run_day(spark: SparkSession, drops: dict[str, DataFrame], day: date, staging_dir: str, warehouse_dir: str,
            after_write=None) -> list[etl.TableCount]:
    """The load job over one delivery day's rows (a day without rows is skipped)."""
    sources = {e: df.where(F.col(DAY) == F.lit(day)) for e, df in drops.items()}
    run_time = datetime.combine(day, time())
    try:
        return etl.run_etl(spark, sources, staging_dir, warehouse_dir, run_time, after_write, run_id=str(day))
    except etl.NoSourceLoaded:
        return []


class StopRequested(RuntimeError):
    """Raised by a write hook to stop a run at a chosen write."""


def stop_after(table: str):
    """A write hook that stops the run right after the first write of ``table``."""
    def hook(name: str) -> None:
        if name == table:
            raise StopRequested(f"stopped after writing {name}")
    return hook


def resume_after_failure(spark: SparkSession, drops: dict[str, DataFrame], warehouse_dir: str, staging_dir: str,
                         fail_day: date, fail_after: str) -> Warehouse:
    """Load all delivery days with one run stopped after a chosen write, then restarted.

    Days before ``fail_day`` are replayed into the warehouse; the run of
    ``fail_day`` is stopped right after its first write of ``fail_after`` and
    then started again from the beginning of that day; the remaining days are
    replayed from the warehouse as the restarted run left it.
    """
    wh = Warehouse(spark, warehouse_dir)
    earlier = replay(spark, drops, last_day=fail_day - timedelta(days=1))
    apply_replay(wh, earlier)
    stage_as_of(spark, earlier, staging_dir)
    try:
        run_day(spark, drops, fail_day, staging_dir, warehouse_dir, after_write=stop_after(fail_after))
    except StopRequested as stop:
        log.info("%s", stop)
    run_day(spark, drops, fail_day, staging_dir, warehouse_dir)
    start = StartState.from_warehouse(wh, staging_dir)
    later = replay(spark, drops, start=start, first_day=fail_day + timedelta(days=1))
    apply_replay(wh, later)
    return wh


def daily_findings(drops: dict[str, DataFrame]) -> DataFrame:
    """The findings of every delivery day, its rows checked against each other only.

    Unlike the log of the load job, which checks an entity without rows on a day by its
    earlier staging, rows of other days never count here.  A check against another entity
    needs drop rows of both on that day.  Returns the day and the error-log columns.
    """
    cleaned = daily_clean(drops)
    parts = [quality.invalid_emails(cleaned["customers"], carry=(DAY,))]
    for child, key, fk, parent in (("orders", "order_id", "customer_id", "customers"), ("payments", "payment_id", "order_id", "orders"),
                                   ("events", "event_id", "customer_id", "customers")):
        # One row per day: small, whatever the size of the drops.
        delivered = F.broadcast(drops[parent].select(DAY).distinct())
        parts.append(quality.orphans(cleaned[child].join(delivered, DAY, "left_semi"), key, fk, cleaned[parent],
                                     cleaning.KEYS[parent], f"stg_{child}", parent, carry=(DAY,), match=((DAY, DAY),)))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    run_time = F.col(DAY).cast("timestamp_ntz")
    return quality.log_rows(found, run_time).select(F.to_date("error_timestamp").alias(DAY), "*")
