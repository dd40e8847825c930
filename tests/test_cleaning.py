"""Entity cleaners: restated unit cases and brute-force comparison on whole drops."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from conftest import data_dir
from tidewater.operators import cleaning, quality
from tidewater.operators.dedup import first_per_key
from tidewater.sources.tables import DROP_COLUMNS, read_drop


def drop(spark, entity, rows):
    """A small drop: rows are dicts of business fields; line_no follows list order."""
    cols = DROP_COLUMNS[entity]
    data = [tuple(r.get(c) for c in cols) + (i + 1,) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols) + ", line_no bigint")


def test_customers_strip_and_case(spark):
    out = cleaning.clean_customers(drop(spark, "customers", [
        {"customer_id": "1", "full_name": "  Ivan  ", "email": "  IVAN@EXAMPLE.COM ", "created_at": "2024-01-01"}]))
    r = out.collect()[0]
    assert (r.full_name, r.email, r.created_at) == ("Ivan", "ivan@example.com", datetime(2024, 1, 1))


def test_customers_first_record_wins(spark):
    out = cleaning.clean_customers(drop(spark, "customers", [
        {"customer_id": "1", "full_name": "A"}, {"customer_id": "1", "full_name": "B"},
        {"customer_id": "2", "full_name": "C"}]))
    assert sorted((r.customer_id, r.full_name) for r in out.collect()) == [("1", "A"), ("2", "C")]


def test_customers_null_key_dropped_bad_date_kept(spark):
    out = cleaning.clean_customers(drop(spark, "customers", [
        {"customer_id": "1", "created_at": "2025-99-99"}, {"customer_id": None},
        {"customer_id": "2", "created_at": "2024-01-01"}]))
    rows = {r.customer_id: r.created_at for r in out.collect()}
    assert rows == {"1": None, "2": datetime(2024, 1, 1)}


def test_orders_required_and_ranges(spark):
    base = {"order_timestamp": "2024-01-01", "quantity": "1", "unit_price": "10"}
    out = cleaning.clean_orders(drop(spark, "orders", [
        {**base, "order_id": "1", "product_id": "A"}, {**base, "order_id": "2", "product_id": "B"},
        {**base, "order_id": "3", "product_id": None},
        {**base, "order_id": "4", "product_id": "A", "quantity": "-1"},
        {**base, "order_id": "5", "product_id": "A", "unit_price": "-5"},
        {**base, "order_id": "6", "product_id": "A", "order_timestamp": "2025-99-99"},
        {**base, "order_id": "1", "product_id": "Z"},
        {**base, "order_id": "7", "product_id": "A", "currency": " usd "}]))
    rows = {r.order_id: r for r in out.collect()}
    assert sorted(rows) == ["1", "2", "7"]
    assert rows["1"].product_id == "A" and rows["7"].currency == "USD"


def test_invalid_first_record_hides_later_valid_one(spark):
    base = {"order_timestamp": "2024-01-01", "quantity": "1", "product_id": "A"}
    out = cleaning.clean_orders(drop(spark, "orders", [
        {**base, "order_id": "1", "unit_price": "error_amount"}, {**base, "order_id": "1.0", "unit_price": "10"}]))
    assert out.count() == 0


def test_payments_rules(spark):
    base = {"payment_timestamp": "2024-01-01", "amount": "100"}
    out = cleaning.clean_payments(drop(spark, "payments", [
        {**base, "payment_id": "1", "amount": "error_amount"}, {**base, "payment_id": "2"},
        {**base, "payment_id": "3", "amount": "-50"}, {**base, "payment_id": "4", "payment_timestamp": None}]))
    assert [r.payment_id for r in out.collect()] == ["2"]


def test_events_rules(spark):
    base = {"event_timestamp": "2024-01-01"}
    out = cleaning.clean_events(drop(spark, "events", [
        {**base, "event_id": "1"}, {**base, "event_id": "BAD_ID"}, {**base, "event_id": "3"},
        {**base, "event_id": "4", "event_timestamp": None}, {**base, "event_id": "1"},
        {**base, "event_id": " BAD_ID", "event_type": " VIEW "}]))
    rows = {r.event_id: r.event_type for r in out.collect()}
    assert rows == {"1": None, "3": None, "BAD_ID": "view"}


def test_cleaners_accept_partial_drops(spark):
    df = spark.createDataFrame([("1", "x@y", 1)], "customer_id string, email string, line_no bigint")
    assert cleaning.clean_customers(df).columns == cleaning.clean_customers(
        drop(spark, "customers", [{"customer_id": "1"}])).columns


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("entity", cleaning.ENTITY_NAMES)
def test_cleaners_match_brute_force(spark, tables, entity):
    raw = read_drop(spark, data_dir(tables), entity)
    expected = brute.CLEANERS[entity]([r.asDict() for r in raw.collect()])
    got = [r.asDict() for r in cleaning.CLEANERS[entity](raw).collect()]
    key = cleaning.KEYS[entity]
    assert sorted(got, key=lambda r: r[key]) == sorted(expected, key=lambda r: r[key])


def test_cleaning_audit(spark, odd):
    drops = {e: read_drop(spark, odd, e) for e in cleaning.ENTITY_NAMES}
    audit = {r.entity: r for r in cleaning.cleaning_audit(drops).collect()}
    for e in cleaning.ENTITY_NAMES:
        assert audit[e].rows_in == drops[e].count()
        assert audit[e].rows_kept == cleaning.CLEANERS[e](drops[e]).count()
        assert audit[e].rows_dropped == audit[e].rows_in - audit[e].rows_kept


def test_quality_checks_fire_on_dirty_input(spark):
    cust = cleaning.parse_customers(drop(spark, "customers", [
        {"customer_id": "1", "email": "a@b"}, {"customer_id": "1.0", "email": "c@d"},
        {"customer_id": "2", "email": "no-at"}, {"customer_id": "3", "email": None}]))
    dups = quality.duplicate_keys(cust, "customer_id", "stg_customers").collect()
    assert sorted(r.line_no for r in dups) == [1, 2]
    assert {r.error_message for r in dups} == {"Duplicate customer_id: 1"}
    emails = {r.record_id: r.error_message for r in quality.invalid_emails(cust).collect()}
    assert emails == {"2": "Invalid email: no-at", "3": "Invalid email: nan"}
    orders = cleaning.parse_orders(drop(spark, "orders", [
        {"order_id": "10", "customer_id": "1", "unit_price": "-5"},
        {"order_id": "11", "customer_id": "9", "unit_price": "-12.340"},
        {"order_id": "12", "customer_id": None, "unit_price": "3"}]))
    orphans = quality.orphans(orders, "order_id", "customer_id", cust, "customer_id", "stg_orders", "customers")
    assert [(r.record_id, r.error_message) for r in orphans.collect()] == [
        ("11", "customer_id 9 not found in customers")]
    neg = quality.negative_values(orders, "unit_price", "order_id", "stg_orders", keep=["line_no"])
    assert sorted(r.error_message for r in neg.collect()) == ["Negative unit_price: -12.34",
                                                              "Negative unit_price: -5.0"]


def test_checks_find_nothing_on_clean_data(spark, sf0001):
    cust = cleaning.clean_customers(read_drop(spark, sf0001, "customers"))
    assert quality.duplicate_keys(cust, "customer_id", "stg_customers").count() == 0
    orders = cleaning.clean_orders(read_drop(spark, sf0001, "orders"))
    assert quality.negative_values(orders, "unit_price", "order_id", "stg_orders").count() == 0


def test_hot_key_is_combined_before_the_shuffle(spark):
    # A third of the rows share one key; the rest are distinct.
    rows = [{"order_id": "7" if i % 3 == 0 else str(1000 + i), "product_id": "p", "quantity": "1",
             "unit_price": str(i % 5), "order_timestamp": "2024-01-01"} for i in range(3000)]
    df = drop(spark, "orders", rows).repartition(6)
    out = cleaning.clean_orders(df)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
    got = {r.order_id: r.line_no for r in out.collect()}
    assert got["7"] == 1 and len(got) == 2001


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["1", "1.0", " 2 ", "3", None, "", "x"]),
                          st.sampled_from(["5", "-1", "two", None, "2.7"]),
                          st.sampled_from(["2024-01-01", "31.02.2024", None, "01/02/2024 10:00"])),
                min_size=1, max_size=40),
       st.integers(1, 7))
def test_cleaning_does_not_depend_on_partitioning(spark, rows, parts):
    fields = [{"order_id": o, "product_id": "p", "quantity": q, "unit_price": "1", "order_timestamp": t}
              for o, q, t in rows]
    df = drop(spark, "orders", fields).repartition(parts)
    expected = brute.clean_orders([r.asDict() for r in drop(spark, "orders", fields).collect()])
    got = [r.asDict() for r in cleaning.clean_orders(df).collect()]
    assert sorted(got, key=lambda r: r["order_id"]) == sorted(expected, key=lambda r: r["order_id"])


def test_whole_rows_are_the_first_of_their_keys(spark):
    rows = spark.createDataFrame(
        [("a", None, 2, 9), ("a", "later", 1, 10), (None, "x", 3, 5), (None, "y", 4, 4), ("b", "z", None, 1)],
        "k string, v string, n int, line_no bigint")
    whole = first_per_key(rows, "k", whole=True)
    assert whole.schema.names == rows.schema.names
    assert set(map(tuple, whole.collect())) == {("a", None, 2, 9), (None, "y", 4, 4), ("b", "z", None, 1)}
