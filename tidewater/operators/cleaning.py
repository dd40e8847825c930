"""Entity cleaners for the raw sales drops.

Each cleaner parses every field of a drop row, keeps the first record of each
cleaned key in delivery order, and only then applies the validity filters.  The
order matters: an invalid first record hides valid later records of the same key,
exactly as the load job has always behaved.

A cleaner is one projection, one keyed aggregate and one filter, so the whole
entity is cleaned in a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import clean_id, parse_money, parse_quantity, parse_timestamp
from tidewater.functions.text import clean_text, parse_flag
from tidewater.operators.dedup import first_per_key

ORDER_COL = "line_no"

# Output layout of every cleaned entity (its key first).
CLEAN_SCHEMAS = {
    "customers": "customer_id string, full_name string, email string, phone string, city string, "
    "created_at timestamp_ntz, line_no bigint",
    "products": "product_id string, product_name string, category string, price decimal(20,8), "
    "currency string, is_active boolean, line_no bigint",
    "orders": "order_id string, customer_id string, product_id string, quantity int, "
    "unit_price decimal(20,8), currency string, order_timestamp timestamp_ntz, status string, line_no bigint",
    "payments": "payment_id string, order_id string, payment_method string, amount decimal(20,8), "
    "currency string, payment_timestamp timestamp_ntz, line_no bigint",
    "events": "event_id string, customer_id string, event_type string, event_timestamp timestamp_ntz, "
    "product_id string, line_no bigint",
}

KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "payments": "payment_id",
    "events": "event_id",
}


def _field(df: DataFrame, name: str) -> Column:
    """A raw field, or a typed null when the drop lacks the column."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def _order(df: DataFrame) -> Column:
    if ORDER_COL not in df.columns:
        raise ValueError(f"a drop needs its delivery order column '{ORDER_COL}'")
    return F.col(ORDER_COL).cast("bigint").alias(ORDER_COL)


def parse_customers(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per-row parsing of the customer drop, before deduplication."""
    return raw.select(
        clean_id(_field(raw, "customer_id")).alias("customer_id"),
        clean_text(_field(raw, "full_name")).alias("full_name"),
        clean_text(_field(raw, "email"), "lower").alias("email"),
        clean_text(_field(raw, "phone")).alias("phone"),
        clean_text(_field(raw, "city")).alias("city"),
        parse_timestamp(_field(raw, "created_at")).alias("created_at"),
        _order(raw),
        *keep,
    )


def parse_products(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        clean_id(_field(raw, "product_id")).alias("product_id"),
        clean_text(_field(raw, "product_name")).alias("product_name"),
        clean_text(_field(raw, "category")).alias("category"),
        parse_money(_field(raw, "price")).alias("price"),
        clean_text(_field(raw, "currency"), "upper").alias("currency"),
        parse_flag(_field(raw, "is_active")).alias("is_active"),
        _order(raw),
        *keep,
    )


def parse_orders(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        clean_id(_field(raw, "order_id")).alias("order_id"),
        clean_id(_field(raw, "customer_id")).alias("customer_id"),
        clean_id(_field(raw, "product_id")).alias("product_id"),
        parse_quantity(_field(raw, "quantity")).alias("quantity"),
        parse_money(_field(raw, "unit_price")).alias("unit_price"),
        clean_text(_field(raw, "currency"), "upper").alias("currency"),
        parse_timestamp(_field(raw, "order_timestamp")).alias("order_timestamp"),
        clean_text(_field(raw, "status")).alias("status"),
        _order(raw),
        *keep,
    )


def parse_payments(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return raw.select(
        clean_id(_field(raw, "payment_id")).alias("payment_id"),
        clean_id(_field(raw, "order_id")).alias("order_id"),
        clean_text(_field(raw, "payment_method")).alias("payment_method"),
        parse_money(_field(raw, "amount")).alias("amount"),
        clean_text(_field(raw, "currency"), "upper").alias("currency"),
        parse_timestamp(_field(raw, "payment_timestamp")).alias("payment_timestamp"),
        _order(raw),
        *keep,
    )


# The event drop marks broken rows with this exact raw id.
BAD_EVENT_ID = "BAD_ID"


def parse_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    kept = raw.where(~_field(raw, "event_id").eqNullSafe(F.lit(BAD_EVENT_ID)))
    return kept.select(
        clean_id(_field(kept, "event_id")).alias("event_id"),
        clean_id(_field(kept, "customer_id")).alias("customer_id"),
        clean_text(_field(kept, "event_type"), "lower").alias("event_type"),
        parse_timestamp(_field(kept, "event_timestamp")).alias("event_timestamp"),
        clean_id(_field(kept, "product_id")).alias("product_id"),
        _order(kept),
        *keep,
    )


def clean_customers(raw: DataFrame, per: tuple[str, ...] = (), whole: bool = False) -> DataFrame:
    """One row per customer id: the first record; rows without an id dropped.

    With ``per`` (for example ``("batch_day",)``) each value of those columns is
    cleaned on its own, as if each delivery were the only input.  ``whole`` suits callers
    that use every column (see ``first_per_key``).
    """
    first = first_per_key(parse_customers(raw, per), ["customer_id", *per], ORDER_COL, whole)
    return first.where(F.col("customer_id").isNotNull())


def clean_products(raw: DataFrame, per: tuple[str, ...] = (), whole: bool = False) -> DataFrame:
    """One row per product id with a name; null and negative prices stay."""
    first = first_per_key(parse_products(raw, per), ["product_id", *per], ORDER_COL, whole)
    return first.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())


def clean_orders(raw: DataFrame, per: tuple[str, ...] = (), whole: bool = False) -> DataFrame:
    """One valid row per order id; the first record decides before validity filters."""
    first = first_per_key(parse_orders(raw, per), ["order_id", *per], ORDER_COL, whole)
    return first.where(
        F.col("order_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("order_timestamp").isNotNull()
        & (F.col("quantity") >= 0)
        & (F.col("unit_price") >= 0)
    )


def clean_payments(raw: DataFrame, per: tuple[str, ...] = (), whole: bool = False) -> DataFrame:
    """One valid row per payment id; unknown or missing orders stay."""
    first = first_per_key(parse_payments(raw, per), ["payment_id", *per], ORDER_COL, whole)
    return first.where(
        F.col("payment_id").isNotNull()
        & F.col("payment_timestamp").isNotNull()
        & (F.col("amount") >= 0)
    )


def clean_events(raw: DataFrame, per: tuple[str, ...] = (), whole: bool = False) -> DataFrame:
    """One valid row per event id, marker rows dropped first."""
    first = first_per_key(parse_events(raw, per), ["event_id", *per], ORDER_COL, whole)
    return first.where(F.col("event_id").isNotNull() & F.col("event_timestamp").isNotNull())


CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "orders": clean_orders,
    "payments": clean_payments,
    "events": clean_events,
}


ENTITY_NAMES = tuple(CLEANERS)


def clean_all(drops: dict[str, DataFrame], whole: bool = False) -> dict[str, DataFrame]:
    """Clean every drop that is present."""
    return {e: CLEANERS[e](df, whole=whole) for e, df in drops.items() if e in CLEANERS}


def cleaning_audit(drops: dict[str, DataFrame], cleaned: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows read, kept and dropped per entity cleaner, computed in one job."""
    cleaned = cleaned if cleaned is not None else clean_all(drops)
    parts = []
    for entity, raw in drops.items():
        parts.append(raw.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(entity).alias("entity"), F.lit("in").alias("kind"), "n"))
        parts.append(cleaned[entity].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(entity).alias("entity"), F.lit("kept").alias("kind"), "n"))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    out = counts.groupBy("entity").agg(
        F.sum(F.when(F.col("kind") == "in", F.col("n"))).cast("bigint").alias("rows_in"),
        F.sum(F.when(F.col("kind") == "kept", F.col("n"))).cast("bigint").alias("rows_kept"),
    )
    return out.select("entity", "rows_in", "rows_kept", (F.col("rows_in") - F.col("rows_kept")).alias("rows_dropped"))


# Fields of the drops that hold ids, times and money, for the value maps.
ID_FIELDS = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "orders": ["order_id", "customer_id", "product_id"],
    "payments": ["payment_id", "order_id"],
    "events": ["event_id", "customer_id", "product_id"],
}
TIME_FIELDS = {
    "customers": ["created_at"],
    "orders": ["order_timestamp"],
    "payments": ["payment_timestamp"],
    "events": ["event_timestamp"],
}
MONEY_FIELDS = {"products": ["price"], "orders": ["unit_price"], "payments": ["amount"]}


def _distinct_values(drops: dict[str, DataFrame], fields: dict[str, list[str]], name: str) -> DataFrame:
    values = None
    for entity, cols in fields.items():
        if entity not in drops:
            continue
        for c in cols:
            part = drops[entity].select(F.col(c).alias(name)).where(F.col(name).isNotNull())
            values = part if values is None else values.unionByName(part)
    # Distinct first, then parse: every distinct text is parsed once.
    return values.distinct()


def clean_id_map(drops: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw id text of the drops with its cleaned id."""
    return _distinct_values(drops, ID_FIELDS, "raw_id").select("raw_id", clean_id("raw_id").alias("clean_id"))


def parse_timestamp_map(drops: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw time text of the drops with its parsed wall-clock time."""
    return _distinct_values(drops, TIME_FIELDS, "raw_ts").select("raw_ts", parse_timestamp("raw_ts").alias("ts"))


def parse_money_map(drops: dict[str, DataFrame]) -> DataFrame:
    """Every distinct raw money text of the drops with its exact value."""
    return _distinct_values(drops, MONEY_FIELDS, "raw_value").select(
        "raw_value", parse_money("raw_value").alias("value"))
