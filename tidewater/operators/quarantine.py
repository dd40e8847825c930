"""Give every delivered row its fate: kept by the cleaner, or set aside with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import exceeds_int, exceeds_money
from tidewater.operators import cleaning

PARSERS = {
    "customers": cleaning.parse_customers,
    "products": cleaning.parse_products,
    "orders": cleaning.parse_orders,
    "payments": cleaning.parse_payments,
    "events": cleaning.parse_events,
}
# What a cleaned row must have, and which numbers may not be negative.
REQUIRED = {
    "customers": ["customer_id"],
    "products": ["product_id", "product_name"],
    "orders": ["order_id", "product_id", "order_timestamp", "unit_price"],
    "payments": ["payment_id", "payment_timestamp", "amount"],
    "events": ["event_id", "event_timestamp"],
}
NOT_NEGATIVE = {"orders": ["quantity", "unit_price"], "payments": ["amount"]}
_MONEY = {"products": "price", "orders": "unit_price", "payments": "amount"}


def row_fates(raw: DataFrame, entity: str) -> DataFrame:
    """(line_no, reason, oversized, raw_data) for every row of a drop.

    ``reason`` is null for a row that cleaning keeps, else the first that applies:

    * ``marker``: the event is marked as broken;
    * ``repeat``: an earlier row has the same cleaned id (rows without one share it);
    * ``missing``: a required value is missing or not valid;
    * ``too large``: a required amount is a number that its column can't hold;
    * ``negative``: a quantity or an amount is below zero.

    ``oversized`` counts the row's numbers that are too large for their columns.  ``raw_data``
    is the row as delivered, as JSON.
    """
    never, money = F.lit(False), _MONEY.get(entity)
    too_large = F.coalesce(exceeds_money(money), never) if money else never
    too_many = F.coalesce(exceeds_int("quantity"), never) if entity == "orders" else never
    marked = raw.select("*", F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("raw_data"),
                        too_large.alias("too_large"), (too_large.cast("int") + too_many.cast("int")).alias("oversized"))
    key = cleaning.KEYS[entity]
    parsed = PARSERS[entity](marked, ("raw_data", "too_large", "oversized"))
    # The first rows are joined back by their own position, which no two ids share, so a
    # very frequent id doesn't meet in one task.
    first = PARSERS[entity](raw).groupBy(key).agg(F.min("line_no").alias("line_no")).select("line_no", F.lit(True).alias("first"))
    missing, negative = never, never
    for c in REQUIRED[entity]:
        missing = missing | (F.col(c).isNull() & ~F.col("too_large") if c == money else F.col(c).isNull())
    for c in NOT_NEGATIVE.get(entity, []):
        negative = negative | F.coalesce(F.col(c) < 0, never)
    needed = F.col("too_large") if money in REQUIRED[entity] else never
    reason = F.when(F.col("first").isNull(), "repeat").when(missing, "missing").when(needed, "too large").when(negative, "negative")
    fates = parsed.join(first, "line_no", "left").select("line_no", reason.alias("reason"), "oversized", "raw_data")
    if entity != "events":
        return fates
    broken = marked.where(F.col("event_id") == cleaning.BAD_EVENT_ID)
    return fates.unionByName(broken.select(F.col("line_no").cast("bigint").alias("line_no"), F.lit("marker").alias("reason"), "oversized", "raw_data"))
