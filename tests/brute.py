"""Plain-Python versions of the parsing and cleaning rules, row by row, used as
brute-force expectations for the Spark implementations."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, InvalidOperation

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?"
                 r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?")
YMD = re.compile(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})")
AB = re.compile(r"([0-9]{1,2})([./])([0-9]{1,2})\2([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2}))?")


def strip(v):
    return None if v is None else v.strip()


def clean_id(v):
    if v is None:
        return None
    s = v.strip()
    if NUMBER.fullmatch(s):
        n = int(Decimal(s).to_integral_value(rounding=ROUND_DOWN))
        return str(n)
    return s


def parse_money(v):
    if v is None:
        return None
    s = v.strip()
    if not NUMBER.fullmatch(s):
        return None
    try:
        d = Decimal(s).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal(10) ** 12 else None


def parse_quantity(v):
    if v is None or not NUMBER.fullmatch(v.strip()):
        return 0
    n = int(Decimal(v.strip()).to_integral_value(rounding=ROUND_DOWN))
    return max(n, -(2 ** 31)) if n < 2 ** 31 else 0


def _dt(y, mo, d, h=0, mi=0, s=0, us=0):
    try:
        return datetime(y, mo, d, h, mi, s, us)
    except ValueError:
        return None


def parse_timestamp(v):
    if v is None:
        return None
    s = v.strip().upper()
    m = ISO.fullmatch(s)
    if m:
        g = m.groups()
        us = int((g[6] or "").ljust(6, "0")[:6]) if g[6] else 0
        return _dt(int(g[0]), int(g[1]), int(g[2]), int(g[3] or 0), int(g[4] or 0), int(g[5] or 0), us)
    m = YMD.fullmatch(s)
    if m:
        return _dt(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    m = AB.fullmatch(s)
    if m:
        a, b, y = int(m.group(1)), int(m.group(3)), int(m.group(4))
        h, mi = int(m.group(5) or 0), int(m.group(6) or 0)
        return _dt(y, a, b, h, mi) or _dt(y, b, a, h, mi)
    return None


def text(v, case=None):
    if v is None:
        return None
    s = v.strip()
    s = s.lower() if case == "lower" else s.upper() if case == "upper" else s
    return s or None


def flag(v):
    return v is not None and v.lower() in ("true", "1", "t")


def first_per_key(rows: list[dict], key: str) -> list[dict]:
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["line_no"]):
        if r[key] in seen:
            continue
        seen.add(r[key])
        out.append(r)
    return out


def clean_customers(raw: list[dict]) -> list[dict]:
    rows = [{"customer_id": clean_id(r["customer_id"]), "full_name": text(r["full_name"]),
             "email": text(r["email"], "lower"), "phone": text(r["phone"]), "city": text(r["city"]),
             "created_at": parse_timestamp(r["created_at"]), "line_no": r["line_no"]} for r in raw]
    return [r for r in first_per_key(rows, "customer_id") if r["customer_id"] is not None]


def clean_products(raw: list[dict]) -> list[dict]:
    rows = [{"product_id": clean_id(r["product_id"]), "product_name": text(r["product_name"]),
             "category": text(r["category"]), "price": parse_money(r["price"]),
             "currency": text(r["currency"], "upper"), "is_active": flag(r["is_active"]),
             "line_no": r["line_no"]} for r in raw]
    return [r for r in first_per_key(rows, "product_id")
            if r["product_id"] is not None and r["product_name"] is not None]


def clean_orders(raw: list[dict]) -> list[dict]:
    rows = [{"order_id": clean_id(r["order_id"]), "customer_id": clean_id(r["customer_id"]),
             "product_id": clean_id(r["product_id"]), "quantity": parse_quantity(r["quantity"]),
             "unit_price": parse_money(r["unit_price"]), "currency": text(r["currency"], "upper"),
             "order_timestamp": parse_timestamp(r["order_timestamp"]), "status": text(r["status"]),
             "line_no": r["line_no"]} for r in raw]
    return [r for r in first_per_key(rows, "order_id")
            if r["order_id"] is not None and r["product_id"] is not None and r["order_timestamp"] is not None
            and r["quantity"] >= 0 and r["unit_price"] is not None and r["unit_price"] >= 0]


def clean_payments(raw: list[dict]) -> list[dict]:
    rows = [{"payment_id": clean_id(r["payment_id"]), "order_id": clean_id(r["order_id"]),
             "payment_method": text(r["payment_method"]), "amount": parse_money(r["amount"]),
             "currency": text(r["currency"], "upper"), "payment_timestamp": parse_timestamp(r["payment_timestamp"]),
             "line_no": r["line_no"]} for r in raw]
    return [r for r in first_per_key(rows, "payment_id")
            if r["payment_id"] is not None and r["payment_timestamp"] is not None
            and r["amount"] is not None and r["amount"] >= 0]


def clean_events(raw: list[dict]) -> list[dict]:
    rows = [{"event_id": clean_id(r["event_id"]), "customer_id": clean_id(r["customer_id"]),
             "event_type": text(r["event_type"], "lower"), "event_timestamp": parse_timestamp(r["event_timestamp"]),
             "product_id": clean_id(r["product_id"]), "line_no": r["line_no"]}
            for r in raw if r["event_id"] != "BAD_ID"]
    return [r for r in first_per_key(rows, "event_id")
            if r["event_id"] is not None and r["event_timestamp"] is not None]


CLEANERS = {"customers": clean_customers, "products": clean_products, "orders": clean_orders,
            "payments": clean_payments, "events": clean_events}
