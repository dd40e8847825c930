"""Data-quality checks.

A check reports rows and never removes them.  Every finding names the staging
table, the record's key, a readable message and the record itself as JSON.
Membership tests are anti joins, so no key set is ever collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import money_text
from tidewater.functions.text import row_json

FINDING_COLUMNS = ["record_id", "table_name", "error_message", "raw_data"]
LOG_SCHEMA = (
    "id string, table_name string, record_id string, error_message string, "
    "error_timestamp timestamp_ntz, raw_data string"
)


def _finding(df: DataFrame, table: str, key: str, message: Column, keep: list[str] | None = None,
             carry: tuple[str, ...] = ()) -> DataFrame:
    fields = [c for c in df.columns if c not in carry]
    cols = [c for c in (keep or [])] + list(carry) + [
        F.col(key).alias("record_id"),
        F.lit(table).alias("table_name"),
        message.alias("error_message"),
        row_json(fields).alias("raw_data"),
    ]
    return df.select(*cols)


def duplicate_keys(df: DataFrame, key: str, table: str, row_id: str = "line_no") -> DataFrame:
    """Every row whose non-null key occurs on two or more rows.

    Keys are counted with a map-side-combined aggregate, and only repeated keys
    are joined back, so a very frequent key does not end up in one task's sort.
    """
    repeated = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(key)
    )
    flagged = df.join(repeated, key, "left_semi")
    msg = F.concat(F.lit(f"Duplicate {key}: "), F.col(key))
    return _finding(flagged, table, key, msg, keep=[row_id]).select(
        row_id, "table_name", "record_id", "error_message", "raw_data")


def invalid_emails(customers: DataFrame, table: str = "stg_customers", carry: tuple[str, ...] = ()) -> DataFrame:
    """Customers whose email is missing or has no '@'; a missing one prints as 'nan'.

    ``carry`` columns are passed through but left out of the record's JSON.
    """
    bad = customers.where(~F.coalesce(F.col("email").contains("@"), F.lit(False)))
    msg = F.concat(F.lit("Invalid email: "), F.coalesce(F.col("email"), F.lit("nan")))
    return _finding(bad, table, "customer_id", msg, carry=carry)


def orphans(
    child: DataFrame,
    child_key: str,
    fk: str,
    parent: DataFrame,
    parent_key: str,
    table: str,
    parent_name: str,
    carry: tuple[str, ...] = (),
    match: tuple[tuple[str, str], ...] = (),
) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key (an anti join).

    ``match`` adds (child column, parent column) pairs that must also be equal,
    so one call checks many (child, parent) table pairs at once; ``carry``
    columns are passed through but left out of the record's JSON.
    """
    extra = [F.col(pc).alias(f"_pm{i}") for i, (_, pc) in enumerate(match)]
    keys = parent.select(F.col(parent_key).alias("_pk"), *extra).where(F.col("_pk").isNotNull())
    found = child.where(F.col(fk).isNotNull())
    cond = found[fk] == keys["_pk"]
    for i, (cc, _) in enumerate(match):
        cond = cond & (found[cc] == keys[f"_pm{i}"])
    missing = found.join(keys, cond, "left_anti")
    msg = F.concat(F.lit(f"{fk} "), F.col(fk), F.lit(f" not found in {parent_name}"))
    return _finding(missing, table, child_key, msg, carry=carry)


def negative_values(df: DataFrame, col: str, key: str, table: str, keep: list[str] | None = None) -> DataFrame:
    """Rows whose value is below zero, the value printed as a short decimal."""
    bad = df.where(F.col(col) < 0)
    msg = F.concat(F.lit(f"Negative {col}: "), money_text(col))
    out = _finding(bad, table, key, msg, keep=keep)
    if keep:
        return out.select(*keep, "table_name", "record_id", "error_message", "raw_data")
    return out


def staged_findings(staged: dict[str, DataFrame]) -> DataFrame | None:
    """All checks the load job runs over its staged tables, for the entities present.

    Customers: repeated key and invalid email.  Orders: unknown customer and
    negative price.  Payments: unknown order and negative amount.  Events: unknown
    customer.  A check needing an absent table is skipped.
    """
    parts: list[DataFrame] = []
    cust, orders, pays, events = (staged.get(k) for k in ("customers", "orders", "payments", "events"))
    if cust is not None:
        parts.append(duplicate_keys(cust, "customer_id", "stg_customers").select(*FINDING_COLUMNS))
        parts.append(invalid_emails(cust))
    if orders is not None:
        if cust is not None:
            parts.append(orphans(orders, "order_id", "customer_id", cust, "customer_id", "stg_orders", "customers"))
        parts.append(negative_values(orders, "unit_price", "order_id", "stg_orders"))
    if pays is not None:
        if orders is not None:
            parts.append(orphans(pays, "payment_id", "order_id", orders, "order_id", "stg_payments", "orders"))
        parts.append(negative_values(pays, "amount", "payment_id", "stg_payments"))
    if events is not None and cust is not None:
        parts.append(orphans(events, "event_id", "customer_id", cust, "customer_id", "stg_events", "customers"))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def log_rows(findings: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Findings as error-log rows: a finding id unique within the run and the run time.

    ``run_time`` is one time for the whole run, or a column when the findings of
    several runs are logged together.
    """
    stamp = run_time if isinstance(run_time, Column) else F.lit(run_time).cast("timestamp_ntz")
    ident = F.sha2(
        F.concat_ws(
            "\u001f",
            F.date_format(stamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
            F.col("table_name"),
            F.coalesce(F.col("record_id"), F.lit("\u0000")),
            F.col("error_message"),
            F.col("raw_data"),
        ),
        256,
    )
    return findings.select(
        ident.alias("id"), "table_name", "record_id", "error_message",
        stamp.alias("error_timestamp"), "raw_data",
    )
