"""A backlog of deliveries of many files: positions, skipped files, staging."""

from __future__ import annotations

import json
import os

import pytest

from tidewater.plans import backlog, etl
from tidewater.sources.tables import DROP_COLUMNS


def put(root: str, name: str, text: str) -> None:
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def order(order_id: str | None, quantity: str) -> dict:
    values = {"order_id": order_id, "customer_id": "1", "product_id": "1", "quantity": quantity, "unit_price": "2.5",
              "currency": "RUB", "order_timestamp": "2024-01-05 10:00:00", "status": "new"}
    return {c: values[c] for c in DROP_COLUMNS["orders"]}


def test_positions_run_on_and_bad_files_are_reported(spark, scratch):
    root = os.path.join(scratch, "deliveries")
    head = "Customer ID,Full Name, Email ,Phone,City,Created At\n"
    put(root, "2024-01-01/customers.csv/1.csv", head + "1,Ann,a@b,,,2024-01-01\nNULL,No Id,,,,\n")
    put(root, "2024-01-01/customers.csv/2.csv", head)
    put(root, "2024-02-01/customers.csv/1.csv", head + "2,Bob,b@b,,,2024-02-01\n1,Late Ann,,,,2024-02-01\n")
    # Made-up damage: a document that breaks off, and a workbook that isn't one.
    put(root, "2024-01-01/orders.json/1.json", json.dumps([order("7", "1"), order(None, "2")], indent=1))
    put(root, "2024-01-01/orders.json/2.json", '[{"order_id": "8", "cust')
    put(root, "2024-01-01/orders.json/3.json", "")
    put(root, "2024-02-01/orders.json", json.dumps([order("7", "9"), order("9", "3")]))
    put(root, "2024-02-01/products.xlsx/1.xlsx", "not a workbook")

    staging = os.path.join(scratch, "staging")
    got = backlog.load_backlog(spark, root, staging)
    records = sorted((r.entity, r.row_pos, str(r.delivery), r.record_id) for r in got.records.collect())
    assert records == [
        ("customers", 1, "2024-01-01", "1"), ("customers", 2, "2024-01-01", None),
        ("customers", 3, "2024-02-01", "2"), ("customers", 4, "2024-02-01", "1"),
        ("orders", 1, "2024-01-01", "7"), ("orders", 2, "2024-01-01", None),
        ("orders", 3, "2024-02-01", "7"), ("orders", 4, "2024-02-01", "9")]

    skipped = {(r.entity, str(r.delivery), r.file and os.path.basename(r.file), r.reason) for r in got.skipped.collect()}
    assert skipped == {
        ("customers", "2024-01-01", "2.csv", "no readable record"), ("orders", "2024-01-01", "2.json", "no readable record"),
        ("orders", "2024-01-01", "3.json", "empty"), ("products", "2024-02-01", "1.xlsx", "no readable record"),
        ("products", "2024-01-01", None, "missing"),
        *((e, f"2024-0{m}-01", None, "missing") for e in ("payments", "events") for m in (1, 2))}

    staged = etl.read_staged(spark, staging)
    assert {(r.customer_id, r.full_name) for r in staged["customers"].collect()} >= {("1", "Ann"), ("2", "Bob")}
    assert {(r.order_id, r.quantity) for r in staged["orders"].collect()} == {("7", 1), ("9", 3)}


def test_a_backlog_without_files_stages_nothing(spark, scratch):
    root = os.path.join(scratch, "nothing")
    os.makedirs(root)
    with pytest.raises(etl.NoSourceLoaded):
        backlog.load_backlog(spark, root, os.path.join(scratch, "untouched"))
    assert not os.path.exists(os.path.join(scratch, "untouched"))
