"""Jobs over the delivery history against plain Python: versions, rejects, staging by day,
findings by day, payments, merged listeners and city series."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from conftest import data_dir
from test_cleaning import drop
from tidewater.jobs import daily_load, forecasting, identity, pipeline, sales
from tidewater.operators import cleaning, lookup, quarantine
from tidewater.operators.history import version_history
from tidewater.operators.ranking import highest_fraction, top_fraction
from tidewater.plans import etl
from tidewater.sources.tables import read_drop, read_table

KEYS = cleaning.KEYS


def raw_rows(spark, folder, entity):
    return [r.asDict() for r in read_drop(spark, folder, entity).collect()]


def by_day(rows):
    days = defaultdict(list)
    for r in rows:
        days[r["batch_day"]].append(r)
    return days


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_customer_versions(spark, tables):
    folder = data_dir(tables)
    last = {}
    for r in sorted(raw_rows(spark, folder, "customers"), key=lambda r: r["line_no"]):
        fields = (brute.text(r["full_name"]), brute.text(r["email"], "lower"), brute.text(r["phone"]), brute.text(r["city"]))
        if brute.clean_id(r["customer_id"]) is not None:
            last[brute.clean_id(r["customer_id"]), r["batch_day"]] = fields
    versions = defaultdict(list)
    for (key, day), fields in sorted(last.items()):
        if not versions[key] or versions[key][-1][0] != fields:
            versions[key].append((fields, day))
    expected = {(key, k + 1, *fields, day, rows[k + 1][1] if k + 1 < len(rows) else None)
                for key, rows in versions.items() for k, (fields, day) in enumerate(rows)}
    got = [tuple(r) for r in sales.customer_history(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_return_to_old_values_is_a_version_and_null_equals_null(spark):
    rows = spark.createDataFrame(
        [("a", None, 1, 1), ("a", None, 2, 2), ("a", "x", 3, 3), ("a", "y", 4, 4), ("a", "x", 4, 5), ("a", None, 5, 6), (None, "x", 1, 7)],
        "id string, city string, batch_day int, line_no int")
    got = [(r.version, r.city, r.valid_from, r.valid_to) for r in version_history(rows, "id", ["city"]).orderBy("version").collect()]
    assert got == [(1, None, 1, 3), (2, "x", 3, 5), (3, None, 5, None)]


def expected_reason(entity, r, seen):
    """Why cleaning drops a row, by the rules in plain Python; None if it stays."""
    key = brute.clean_id(r[KEYS[entity]])
    if entity == "events" and r["event_id"] == "BAD_ID":
        return "marker"
    if key in seen:
        return "repeat"
    seen.add(key)
    money = {"orders": "unit_price", "payments": "amount"}.get(entity)
    raw = (r[money] or "").strip() if money else ""
    large = bool(brute.NUMBER.fullmatch(raw)) and abs(Decimal(raw)) >= 10**12
    needed = {"customers": [], "products": [brute.text(r.get("product_name"))],
              "orders": [brute.clean_id(r.get("product_id")), brute.parse_timestamp(r.get("order_timestamp"))],
              "payments": [brute.parse_timestamp(r.get("payment_timestamp"))],
              "events": [brute.parse_timestamp(r.get("event_timestamp"))]}[entity]
    if key is None or None in needed or money and not large and brute.parse_money(r[money]) is None:
        return "missing"
    if large:
        return "too large"
    if money and brute.parse_money(r[money]) < 0 or entity == "orders" and brute.parse_quantity(r["quantity"]) < 0:
        return "negative"
    return None


def test_every_row_is_clean_or_set_aside_with_its_reason(spark, sf0001):
    rejects = pipeline.quarantine_rejects(spark, sf0001).collect()
    got = {(r.entity, r.line_no): r.reason for r in rejects}
    assert len(got) == len(rejects)
    expected, raw = {}, {}
    for entity in cleaning.ENTITY_NAMES:
        seen = set()
        for r in sorted(raw_rows(spark, sf0001, entity), key=lambda r: r["line_no"]):
            raw[entity, r["line_no"]] = {k: None if v is None else str(v) for k, v in r.items()}
            if reason := expected_reason(entity, r, seen):
                expected[entity, r["line_no"]] = reason
    assert got == expected
    for r in rejects:
        assert {k: None if v is None else str(v) for k, v in json.loads(r.raw_data).items()} == raw[r.entity, r.line_no]
    dropped = {r.entity: r.rows_dropped for r in sales.cleaning_audit(spark, sf0001).collect()}
    assert Counter(entity for entity, _ in got) == Counter({e: n for e, n in dropped.items() if n})


def test_numbers_beyond_their_columns(spark):
    base = {"product_id": "p", "order_timestamp": "2024-01-01", "unit_price": "10"}
    orders = drop(spark, "orders", [
        {**base, "order_id": "1", "quantity": "-3000000000"}, {**base, "order_id": "2", "quantity": "3000000000"},
        {**base, "order_id": "3", "quantity": "-1e15"}, {**base, "order_id": "4", "quantity": "-0.5"},
        {**base, "order_id": "5", "quantity": "1", "unit_price": "1e12"}, {**base, "order_id": "6", "unit_price": "-1e13"},
        {**base, "order_id": "7", "quantity": "1e999"}])
    assert {r.order_id: r.quantity for r in cleaning.clean_orders(orders).collect()} == {"2": 0, "4": 0, "7": 0}
    fates = {r.line_no: (r.reason, r.oversized) for r in quarantine.row_fates(orders, "orders").collect()}
    assert fates == {1: ("negative", 0), 2: (None, 1), 3: ("negative", 0), 4: (None, 0), 5: ("too large", 1), 6: ("too large", 1),
                     7: (None, 1)}


def test_staging_by_day_can_be_repeated(spark, odd, scratch):
    drops = {e: read_drop(spark, odd, e).where("batch_day between '2022-03-01' and '2022-03-20'") for e in ("customers", "orders", "events")}
    counts = {(r.table_name, r.batch_day): r.row_count for r in etl.append_staged_days(spark, drops, scratch).collect()}
    expected = {}
    for entity, raw in drops.items():
        for day, rows in by_day([r.asDict() for r in raw.collect()]).items():
            if n := len(brute.CLEANERS[entity](rows)):
                expected[f"stg_{entity}", day] = n
    assert counts == expected
    day = max(d for name, d in counts if name == "stg_orders")
    again = etl.append_staged_days(spark, {"orders": drops["orders"].where(F.col("batch_day") == day)}, scratch).collect()
    assert [(r.batch_day, r.row_count) for r in again] == [(day, counts["stg_orders", day])]
    staged = spark.read.parquet(f"{scratch}/stg_orders")
    assert staged.count() == sum(n for (name, _), n in counts.items() if name == "stg_orders")


def test_findings_of_each_day(spark, sf0001):
    days = {e: by_day(raw_rows(spark, sf0001, e)) for e in ("customers", "orders", "payments", "events")}
    clean = {e: {d: brute.CLEANERS[e](rows) for d, rows in days[e].items()} for e in days}
    expected = set()
    for day, rows in clean["customers"].items():
        expected |= {(day, "stg_customers", r["customer_id"], f"Invalid email: {r['email'] or 'nan'}")
                     for r in rows if "@" not in (r["email"] or "")}
    for child, fk, parent in (("orders", "customer_id", "customers"), ("payments", "order_id", "orders"), ("events", "customer_id", "customers")):
        for day, rows in clean[child].items():
            if day in days[parent]:
                known = {r[KEYS[parent]] for r in clean[parent][day]}
                expected |= {(day, f"stg_{child}", r[KEYS[child]], f"{fk} {r[fk]} not found in {parent}")
                             for r in rows if r[fk] is not None and r[fk] not in known}
    got = [(r.batch_day, r.table_name, r.record_id, r.error_message) for r in daily_load.daily_error_log(spark, sf0001).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_orders_against_payments(spark, sf0001):
    ordered = {r.order_id: r.total_amount for r in sales.load_fact_order(spark, sf0001).collect()}
    paid = defaultdict(list)
    for r in sales.load_fact_payment(spark, sf0001).collect():
        paid[r.order_id].append(r.amount)
    expected = {(o, ordered.get(o), len(paid.get(o, [])), sum(paid.get(o, [])), (ordered.get(o) or 0) - sum(paid.get(o, [])))
                for o in ordered.keys() | paid.keys()}
    got = [tuple(r) for r in sales.reconcile_payments(spark, sf0001).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert None in {r[0] for r in got}


@pytest.mark.parametrize("share", [0.001, 0.05, 1.0])
def test_listeners_merged_with_and_without_frequent_ids(spark, sf0001, scratch, monkeypatch, share):
    monkeypatch.setattr(lookup, "SHARE", share)
    person = {r.id: r.new_id for r in identity.resolve_ids_sentinel(spark, sf0001).collect()}
    plays = read_table(spark, sf0001, "listening_logs").collect()
    people = defaultdict(list)
    for r in plays:
        if r.user_id is not None:
            people[person.get(r.user_id, r.user_id)].append(r)
    expected = set()
    for key, rows in people.items():
        times = [r.listen_time for r in rows if r.listen_time is not None]
        expected.add((key, len({r.user_id for r in rows}), len(rows), min(times, default=None), max(times, default=None)))
    got = [tuple(r) for r in identity.merge_listener_ids(spark, sf0001, f"{scratch}/log").collect()]
    assert len(got) == len(expected) and set(got) == expected
    merged = spark.read.parquet(f"{scratch}/log").collect()
    assert Counter(map(tuple, merged)) == Counter(tuple({**r.asDict(), "user_id": person.get(r.user_id, r.user_id)}.values()) for r in plays)


def test_order_series_by_city(spark, sf0001):
    city = {r["customer_id"]: r["city"] for r in brute.clean_customers(raw_rows(spark, sf0001, "customers"))}
    counts = defaultdict(Counter)
    for r in brute.clean_orders(raw_rows(spark, sf0001, "orders")):
        if city.get(r["customer_id"]) is not None:
            counts[city[r["customer_id"]]][r["order_timestamp"].year * 12 + r["order_timestamp"].month - 1] += 1
    expected = {(c, m, months.get(m)) for c, months in counts.items() for m in range(min(months), max(months) + 1)}
    got = [(r.city, r.month_start.year * 12 + r.month_start.month - 1, r.target)
           for r in forecasting.segment_order_series(spark, sf0001).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_highest_fraction_equals_a_full_ranking(spark):
    scores = [(k * 7919 % 101, k % 5) for k in range(101)]
    df = spark.createDataFrame(scores, "id int, n int")
    for fraction in (0, 0.01, 0.2, 0.5, 0.99, 1):
        ranked = top_fraction(df, [df.n.desc(), df.id.asc()], fraction)
        assert {r.id for r in highest_fraction(df, "n", "id", fraction).collect()} == {r.id for r in ranked.collect()}
    assert highest_fraction(df.limit(0), "n", "id").count() == 0
