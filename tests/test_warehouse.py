"""Warehouse loads: insert-if-absent, reruns, marks, stops and restarts, and the
daily replay against one real run per day."""

from __future__ import annotations

import shutil
import uuid
from datetime import date, datetime

import pytest

from test_cleaning import drop
from tidewater.jobs import pipeline
from tidewater.operators import cleaning
from tidewater.plans import daily, etl, repair
from tidewater.plans.warehouse import KEYS, Warehouse, build_star
from tidewater.sources.stores import CatalogTables
from tidewater.sources.tables import DROP_COLUMNS, read_drop


def day_drops(spark, spec):
    """Drops from {entity: [(batch_day, {fields})]}; line_no follows list order."""
    out = {}
    for entity in cleaning.ENTITY_NAMES:
        cols = DROP_COLUMNS[entity]
        rows = [tuple(f.get(c) for c in cols) + (d, i + 1) for i, (d, f) in enumerate(spec.get(entity, []))]
        out[entity] = spark.createDataFrame(
            rows, ", ".join(f"{c} string" for c in cols) + ", batch_day date, line_no bigint")
    return out


D1, D2, D3, D4 = date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3), date(2024, 1, 4)


def order(oid, cid, ts, pid="p1", price="10"):
    return {"order_id": oid, "customer_id": cid, "product_id": pid, "quantity": "2", "unit_price": price,
            "order_timestamp": ts, "status": "done"}


# A made-up delivery history: a late order, an order re-sent with a later time
# (so a day's only order after the mark is already loaded), a customer who
# arrives after their first order, and payments reaching customers through the
# orders staged on their day.
SPEC = {
    "customers": [(D1, {"customer_id": "c1", "created_at": "2023-12-31 10:00:00", "email": "a@b"}),
                  (D3, {"customer_id": "c2", "created_at": "2024-01-03 09:00:00", "email": "nope"})],
    "products": [(D1, {"product_id": "p1", "product_name": "Tea", "price": "1.005"})],
    "orders": [(D1, order("o1", "c1", "2024-01-01 08:00:00")),
               (D1, order("o2", "c2", "2024-01-01 09:00:00")),
               (D2, order("o1", "c1", "2024-01-02 08:00:00")),
               (D2, order("o3", "c1", "2023-12-30 08:00:00")),
               (D3, order("o4", "c2", "2024-01-03 10:00:00")),
               (D4, order("o5", "c9", "2024-01-04 10:00:00", price="3.333"))],
    "payments": [(D1, {"payment_id": "y1", "order_id": "o1", "amount": "20", "payment_timestamp": "2024-01-01 12:00:00"}),
                 (D4, {"payment_id": "y2", "order_id": "o4", "amount": "5", "payment_timestamp": "2024-01-04 12:00:00"})],
    "events": [(D2, {"event_id": "e1", "customer_id": "c1", "event_timestamp": "2024-01-02 01:00:00"}),
               (D3, {"event_id": "e2", "customer_id": "c2", "product_id": "p1",
                     "event_timestamp": "2024-01-03 11:00:00"})],
}
TABLES = ["dim_customer", "dim_product", "dim_date", "fact_order", "fact_payment", "fact_event"]


def snapshot(wh):
    return {t: sorted(map(tuple, wh.table(t).collect()), key=str) for t in TABLES}


def test_replay_equals_one_run_per_day(spark, scratch):
    drops = day_drops(spark, SPEC)
    loop = Warehouse(spark, f"{scratch}/loop")
    for d in daily.delivery_days(drops):
        daily.run_day(spark, drops, d, f"{scratch}/stg", f"{scratch}/loop")
    replayed = Warehouse(spark, f"{scratch}/replay")
    result = daily.replay(spark, drops)
    daily.apply_replay(replayed, result)
    assert snapshot(replayed) == snapshot(loop)
    log_cols = ["id", "table_name", "record_id", "error_message", "error_timestamp", "raw_data"]
    replay_log = sorted(map(tuple, replayed.table("error_log").select(*log_cols).collect()))
    loop_log = sorted(map(tuple, loop.table("error_log").select(*log_cols).collect()))
    assert replay_log == loop_log and len(loop_log) > 0
    assert {t: replayed.mark(t) for t in daily.MARKED_TABLES} == {t: loop.mark(t) for t in daily.MARKED_TABLES}
    facts = {r.order_id: r for r in replayed.table("fact_order").collect()}
    # o1 loads on day 1; its later copy on day 2 is already present and moves no mark;
    # o3 is late; c2 is unknown when o2 loads but known when o4 loads.
    assert sorted(facts) == ["o1", "o2", "o4", "o5"]
    assert facts["o2"].customer_id == "UNKNOWN" and facts["o4"].customer_id == "c2"
    assert facts["o5"].customer_id == "UNKNOWN" and str(facts["o5"].total_amount) == "6.67"
    skipped = {(r.order_id, r.batch_day) for r in daily.skipped_late_orders(spark, result).collect()}
    assert skipped == {("o3", D2)}
    pays = {r.payment_id: r.customer_id for r in replayed.table("fact_payment").collect()}
    assert pays == {"y1": "c1", "y2": "UNKNOWN"}


@pytest.mark.parametrize("stop_at", ["stg_orders", "fact_order", "mark:fact_order"])
def test_restart_after_stop_matches_uninterrupted(spark, scratch, stop_at):
    drops = day_drops(spark, SPEC)
    uninterrupted = Warehouse(spark, f"{scratch}/ref")
    daily.apply_replay(uninterrupted, daily.replay(spark, drops))
    wh = daily.resume_after_failure(spark, drops, f"{scratch}/wh", f"{scratch}/stg", D3, stop_at)
    assert snapshot(wh) == snapshot(uninterrupted)
    assert {t: wh.mark(t) for t in daily.MARKED_TABLES} == {t: uninterrupted.mark(t) for t in daily.MARKED_TABLES}


def test_full_load_counts_and_rerun_inserts_nothing(spark, scratch, sf0001):
    drops = {e: read_drop(spark, sf0001, e) for e in cleaning.ENTITY_NAMES}
    counts = etl.run_etl(spark, drops, f"{scratch}/stg", f"{scratch}/wh", datetime(2026, 1, 1))
    got = {c.table_name: c.row_count for c in counts}
    star = build_star(spark, {e: cleaning.CLEANERS[e](df) for e, df in drops.items()})
    for name in TABLES:
        assert got[name] == star[name].count(), name
    for e in cleaning.ENTITY_NAMES:
        assert got[f"stg_{e}"] == cleaning.CLEANERS[e](drops[e]).count()
    wh = Warehouse(spark, f"{scratch}/wh")
    again = wh.load(spark, etl.read_staged(spark, f"{scratch}/stg"), run_id="second")
    assert all(r.rows_inserted == 0 for r in again)
    for name in TABLES:
        keys = wh.table(name).select(wh_key(name))
        assert keys.count() == keys.distinct().count()


def wh_key(name):
    return KEYS[name]


def test_empty_entity_keeps_previous_staging(spark, scratch):
    first = {"customers": drop(spark, "customers", [{"customer_id": "1"}])}
    etl.stage_tables(spark, cleaning.clean_all(first), scratch)
    empty = {"customers": drop(spark, "customers", [{"customer_id": None}])}
    counts = etl.stage_tables(spark, cleaning.clean_all(empty), scratch)
    assert counts[0].row_count == 1
    assert [r.customer_id for r in etl.read_staged(spark, scratch)["customers"].collect()] == ["1"]


def test_load_keeps_rows_of_tables_without_completion_markers(spark, scratch):
    drops = day_drops(spark, SPEC)
    daily.run_day(spark, drops, D1, f"{scratch}/stg", f"{scratch}/full")
    # A copy without the marker files, as some stores and copying tools leave it.
    shutil.copytree(f"{scratch}/full", f"{scratch}/copy", ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc"))
    before = snapshot(Warehouse(spark, f"{scratch}/copy"))
    daily.run_day(spark, drops, D4, f"{scratch}/stg", f"{scratch}/copy")
    after = snapshot(Warehouse(spark, f"{scratch}/copy"))
    assert all(set(before[t]) <= set(after[t]) for t in TABLES) and len(after["fact_order"]) == len(before["fact_order"]) + 1


def test_load_that_inserts_nothing_leaves_the_mark(spark, scratch):
    wh = Warehouse(spark, scratch)

    def load(*orders):
        rows = drop(spark, "orders", list(orders))
        wh.load(spark, {"customers": cleaning.clean_customers(drop(spark, "customers", [{"customer_id": "c1"}])),
                        "orders": cleaning.clean_orders(rows)})

    load(order("o1", "c1", "2024-01-01 08:00:00"))
    load(order("o1", "c1", "2024-01-20 08:00:00"))
    assert wh.mark("fact_order") == datetime(2024, 1, 1, 8)
    load(order("o2", "c1", "2024-01-10 08:00:00"))
    assert {r.order_id for r in wh.table("fact_order").collect()} == {"o1", "o2"}


def test_repair_adds_late_rows_and_relinks_placeholders(spark, scratch, monkeypatch):
    drops = day_drops(spark, {**SPEC, "customers": SPEC["customers"] + [
        (D4, {"customer_id": "c9", "created_at": "2023-01-01"}), (D4, {"customer_id": "c8"})],
        "payments": SPEC["payments"] + [(D4, {"payment_id": "y3", "order_id": "o3", "amount": "1", "payment_timestamp": "2023-12-30"})]})
    wh = Warehouse(spark, scratch)
    days = daily.replay(spark, drops)
    daily.apply_replay(wh, days)
    loaded = snapshot(wh)

    def stop(*args):
        raise daily.StopRequested

    with monkeypatch.context() as m:  # stopped before the switch: the old tables stay in use
        m.setattr(wh.tables, "switch", stop)
        with pytest.raises(daily.StopRequested):
            repair.repair(wh, days)
    assert snapshot(wh) == loaded
    changes = {tuple(r) for r in repair.repair(wh, days).collect()}
    assert changes == {
        ("fact_order", "o3", "added", "c1", "p1"), ("fact_order", "o2", "relinked", "c2", "p1"), ("fact_order", "o5", "relinked", "c9", "p1"),
        ("fact_payment", "y3", "added", "c1", None), ("fact_payment", "y2", "relinked", "c2", None)}
    repaired = snapshot(wh)
    assert {r[0] for r in repaired["dim_customer"]} == {"UNKNOWN", "c1", "c2", "c9"}  # c8 has no creation time
    assert {r[0] for r in repaired["dim_date"]} == {r[0] for r in loaded["dim_date"]} | {date(2023, 12, 30)}
    old, new = ({r[0]: r for r in s["fact_order"]} for s in (loaded, repaired))
    assert set(new) == set(old) | {"o3"} and all(new[k][2:] == old[k][2:] for k in old)
    assert repair.repair(wh, days).count() == 0 and snapshot(wh) == repaired
    daily.run_day(spark, drops, D4, f"{scratch}/stg", scratch)  # later loads go on with the repaired tables
    assert snapshot(wh) == repaired


def test_kept_origins_are_found_once(spark):
    """Loads and repairs read the stored rows behind the facts instead of searching all days again."""
    drops = day_drops(spark, SPEC)
    kept, plain = daily.replay(spark, drops, keep_origins=True), daily.replay(spark, drops)
    for table in ("fact_order", "fact_payment", "fact_event"):
        assert "Aggregate" not in kept.origins[table]._jdf.queryExecution().optimizedPlan().toString()
        for k, p in ((kept.rows, plain.rows), (kept.origins, plain.origins)):
            assert sorted(map(tuple, k[table].collect()), key=str) == sorted(map(tuple, p[table].collect()), key=str)
    assert {r.order_id for r in kept.origins["fact_order"].where("late").collect()} == {"o3"}


def test_catalog_tables_hold_what_folders_hold(spark, sf0001, scratch):
    counts = {c.table_name: c.row_count for c in etl.run_etl(
        spark, {e: read_drop(spark, sf0001, e) for e in cleaning.ENTITY_NAMES}, f"{scratch}/stg", f"{scratch}/wh", datetime(2026, 1, 1))}
    rows = pipeline.load_catalog_tables(spark, sf0001).collect()
    for storage_format in ("parquet", "orc"):
        assert {r.table_name: r.row_count for r in rows if r.storage_format == storage_format} == counts
    assert {r.table_name for r in rows if r.schema_name == "dwh"} == set(TABLES)


def test_second_load_of_catalog_tables_inserts_nothing(spark, scratch):
    drops = day_drops(spark, SPEC)
    tag = uuid.uuid4().hex[:8]
    staging, dwh = (CatalogTables(spark, f"{name}_{tag}", "orc", f"{scratch}/{name}") for name in ("staging", "dwh"))
    folder = Warehouse(spark, f"{scratch}/folder")
    first = etl.run_etl(spark, drops, staging, dwh, datetime(2026, 1, 1), log_tables=staging)
    assert first == etl.run_etl(spark, drops, f"{scratch}/stg", folder.tables, datetime(2026, 1, 1))
    assert snapshot(Warehouse(spark, dwh)) == snapshot(folder)
    for name in TABLES:
        stored = spark.table(f"dwh_{tag}.{name}")
        assert stored.dtypes == folder.table(name).dtypes
    again = etl.run_etl(spark, drops, staging, dwh, datetime(2026, 1, 2), log_tables=staging)
    assert all(c.row_count == 0 for c in again if c.table_name in TABLES)
    assert {r.table_name for r in spark.table(f"dwh_{tag}.etl_control").collect()} == {
        "dim_customer", "dim_product", "fact_order", "fact_payment", "fact_event"}


@pytest.mark.parametrize("stop_at", ["dim_customer", "fact_order"])
def test_stopped_catch_up_ends_as_one_run_per_day(spark, scratch, stop_at):
    drops = day_drops(spark, SPEC)
    expected = Warehouse(spark, f"{scratch}/days")
    daily.apply_replay(expected, daily.replay(spark, drops))
    wh = Warehouse(spark, f"{scratch}/wh", daily.stop_after(stop_at))
    for _ in range(2):  # stopped twice at the same write
        with pytest.raises(daily.StopRequested):
            daily.catch_up(wh, drops, f"{scratch}/stg", D1)
    wh.after_write = None
    daily.catch_up(wh, drops, f"{scratch}/stg", D1)
    log = sorted(map(tuple, wh.table("error_log").collect()))
    assert snapshot(wh) == snapshot(expected) and log == sorted(map(tuple, expected.table("error_log").collect()))
    assert {t: wh.mark(t) for t in daily.MARKED_TABLES} == {t: expected.mark(t) for t in daily.MARKED_TABLES}
    daily.catch_up(wh, drops, f"{scratch}/stg", D1)
    assert snapshot(wh) == snapshot(expected) and wh.table("error_log").count() == len(log)
