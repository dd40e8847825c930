"""Jobs over the raw sales drops: cleaning, checks, warehouse and sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import UNICODE_SPACES
from tidewater.operators import cleaning, history, quality
from tidewater.plans import behaviour, sales_reports, warehouse
from tidewater.sources.tables import read_drop, read_drops


def _clean(spark: SparkSession, tables_dir: str, entity: str) -> DataFrame:
    return cleaning.CLEANERS[entity](read_drop(spark, tables_dir, entity))


def clean_id_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_id_map(read_drops(spark, tables_dir))


def parse_timestamp_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_timestamp_map(read_drops(spark, tables_dir))


def parse_money_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.parse_money_map(read_drops(spark, tables_dir))


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, "customers")


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, "products")


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, "orders")


def clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, "payments")


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir, "events")


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_drops(spark, tables_dir))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer's contact data over the deliveries."""
    parsed = cleaning.parse_customers(read_drop(spark, tables_dir, "customers"), ("batch_day",))
    return history.version_history(parsed, "customer_id", ["full_name", "email", "phone", "city"])


def reconcile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders against their payments, one row per order id found in either."""
    orders, payments = (_clean(spark, tables_dir, e) for e in ("orders", "payments"))
    return sales_reports.reconcile_payments(
        warehouse.order_rows(orders, None, None), warehouse.payment_rows(payments, None, None))


def order_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the site events that led to it."""
    return behaviour.order_journeys(*(_clean(spark, tables_dir, e) for e in ("orders", "events")))


# Quality checks -------------------------------------------------------------

def dq_duplicate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer record whose cleaned id repeats in the drop (before dedup)."""
    parsed = cleaning.parse_customers(read_drop(spark, tables_dir, "customers"))
    return quality.duplicate_keys(parsed, "customer_id", "stg_customers")


def dq_invalid_email(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_emails(_clean(spark, tables_dir, "customers"))


def dq_order_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, cust = _clean(spark, tables_dir, "orders"), _clean(spark, tables_dir, "customers")
    return quality.orphans(orders, "order_id", "customer_id", cust, "customer_id", "stg_orders", "customers")


def dq_payment_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    pays, orders = _clean(spark, tables_dir, "payments"), _clean(spark, tables_dir, "orders")
    return quality.orphans(pays, "payment_id", "order_id", orders, "order_id", "stg_payments", "orders")


def dq_event_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, cust = _clean(spark, tables_dir, "events"), _clean(spark, tables_dir, "customers")
    return quality.orphans(events, "event_id", "customer_id", cust, "customer_id", "stg_events", "customers")


def dq_negative_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order records with a negative unit price, before the cleaner removes them."""
    parsed = cleaning.parse_orders(read_drop(spark, tables_dir, "orders"))
    return quality.negative_values(parsed, "unit_price", "order_id", "stg_orders", keep=["line_no"])


def dq_negative_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = cleaning.parse_payments(read_drop(spark, tables_dir, "payments"))
    return quality.negative_values(parsed, "amount", "payment_id", "stg_payments", keep=["line_no"])


# Warehouse built in memory from one full load ---------------------------------

def staged(spark: SparkSession, tables_dir: str, entities=cleaning.CLEANERS) -> dict[str, DataFrame]:
    return {e: _clean(spark, tables_dir, e) for e in entities}


def star(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The star schema one full load builds from the drops, without writing it."""
    return warehouse.build_star(spark, staged(spark, tables_dir))


def load_dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir)["dim_customer"]


def load_dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir)["dim_product"]


def load_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir)["dim_date"]


def load_fact_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir)["fact_order"]


def load_fact_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir)["fact_payment"]


def load_fact_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star(spark, tables_dir)["fact_event"]


# Sales reports ------------------------------------------------------------------
# Each report builds only the parts of the star it reads; the rows it sees are
# those of a full load.

def _dim_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    cust = _clean(spark, tables_dir, "customers")
    return warehouse.placeholder_customer(spark).unionByName(
        warehouse.customer_rows(cust).where(F.col("customer_id") != warehouse.UNKNOWN))


def _dim_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    prod = _clean(spark, tables_dir, "products")
    return warehouse.placeholder_product(spark).unionByName(
        warehouse.product_rows(prod).where(F.col("product_id") != warehouse.UNKNOWN))


def top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = _dim_customer(spark, tables_dir)
    facts = warehouse.order_rows(_clean(spark, tables_dir, "orders"), customers, None)
    return sales_reports.top_customers(facts, customers)


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per month: no key is read, and every order date is a dimension date."""
    orders = _clean(spark, tables_dir, "orders")
    facts = warehouse.order_rows(orders, None, None)
    return sales_reports.monthly_revenue(facts, warehouse.date_rows((orders, "order_timestamp")))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = _dim_product(spark, tables_dir)
    facts = warehouse.order_rows(_clean(spark, tables_dir, "orders"), None, products)
    return sales_reports.top_products(facts, products)


def top_products_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = _dim_product(spark, tables_dir)
    facts = warehouse.order_rows(_clean(spark, tables_dir, "orders"), None, products)
    return sales_reports.top_products(facts, products, approx=True)


def top_customers_last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = _dim_customer(spark, tables_dir)
    facts = warehouse.order_rows(_clean(spark, tables_dir, "orders"), customers, None)
    events = warehouse.event_rows(_clean(spark, tables_dir, "events"), customers, None)
    return sales_reports.top_customers_last_activity(facts, events)


def customers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = _dim_customer(spark, tables_dir)
    facts = warehouse.order_rows(_clean(spark, tables_dir, "orders"), customers, None)
    return sales_reports.customers_without_orders(customers, facts)


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mark of every time-marked table after one full load into an empty warehouse.

    A marked table's mark becomes the greatest staged time after the initial
    mark when the load inserted rows, and stays at the initial mark otherwise.
    """
    st = staged(spark, tables_dir, ("customers", "orders", "payments", "events"))
    parts = []
    for table, (entity, ts_col) in warehouse.MARKED.items():
        loaded = warehouse.after_mark(st[entity], ts_col, warehouse.INITIAL_MARK)
        parts.append(loaded.agg(F.max(ts_col).alias("m")).select(
            F.lit(table).alias("table_name"),
            F.coalesce(F.col("m"), F.lit(warehouse.INITIAL_MARK).cast("timestamp_ntz")).alias("last_load_date")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, tables registered as views under their names) for the
# product cleaning and the product dimension; tests compare the jobs with it.

def _sql_strip(col: str) -> str:
    return f"trim({col}, '{UNICODE_SPACES}')"


def _sql_clean_id(col: str) -> str:
    s = _sql_strip(col)
    digits = f"ltrim(regexp_extract({s}, '^[+-]?([0-9]+)', 1), '0')"
    return (
        f"CASE WHEN {col} IS NULL THEN NULL "
        f"WHEN regexp_full_match({s}, '[+-]?[0-9]+([.][0-9]*)?') THEN "
        f"CASE WHEN {digits} = '' THEN '0' WHEN starts_with({s}, '-') THEN '-' || {digits} ELSE {digits} END "
        f"WHEN regexp_full_match({s}, '[+-]?[0-9]+([.][0-9]*)?[eE][+-]?[0-9]+') THEN "
        f"coalesce(CAST(CAST(trunc(try_cast({s} AS DECIMAL(38,6))) AS DECIMAL(38,0)) AS VARCHAR), {s}) "
        f"ELSE {s} END"
    )


CLEAN_PRODUCTS_SQL = f"""
WITH parsed AS (
  SELECT {_sql_clean_id('product_id')} AS product_id,
         nullif({_sql_strip('product_name')}, '') AS product_name,
         nullif({_sql_strip('category')}, '') AS category,
         CASE WHEN regexp_full_match({_sql_strip('price')}, '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?')
              THEN try_cast({_sql_strip('price')} AS DECIMAL(20,8)) END AS price,
         nullif(upper({_sql_strip('currency')}), '') AS currency,
         coalesce(lower(is_active) IN ('true', '1', 't'), false) AS is_active,
         line_no
  FROM raw_products
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no) AS rn FROM parsed
)
SELECT product_id, product_name, category, price, currency, is_active, line_no
FROM ranked WHERE rn = 1 AND product_id IS NOT NULL AND product_name IS NOT NULL
"""

LOAD_DIM_PRODUCT_SQL = f"""
WITH cp AS ({CLEAN_PRODUCTS_SQL})
SELECT 'UNKNOWN' AS product_id, 'Unknown Product' AS product_name, NULL AS category,
       CAST(NULL AS DECIMAL(10,2)) AS price, NULL AS currency, CAST(NULL AS BOOLEAN) AS is_active
UNION ALL
SELECT product_id, product_name, category, CAST(price AS DECIMAL(10,2)), currency, is_active
FROM cp WHERE product_id <> 'UNKNOWN'
"""

_ID_SOURCES = [("raw_customers", "customer_id"), ("raw_products", "product_id"), ("raw_orders", "order_id"),
               ("raw_orders", "customer_id"), ("raw_orders", "product_id"), ("raw_payments", "payment_id"),
               ("raw_payments", "order_id"), ("raw_events", "event_id"), ("raw_events", "customer_id"),
               ("raw_events", "product_id")]

CLEAN_ID_MAP_SQL = f"""
WITH ids AS ({" UNION ".join(f"SELECT {c} AS raw_id FROM {t}" for t, c in _ID_SOURCES)})
SELECT raw_id, {_sql_clean_id('raw_id')} AS clean_id FROM ids WHERE raw_id IS NOT NULL
"""

PARSE_MONEY_MAP_SQL = f"""
WITH v AS (SELECT price AS raw_value FROM raw_products UNION SELECT unit_price FROM raw_orders
           UNION SELECT amount FROM raw_payments)
SELECT raw_value,
       CASE WHEN regexp_full_match({_sql_strip('raw_value')}, '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?')
            THEN try_cast({_sql_strip('raw_value')} AS DECIMAL(20,8)) END AS value
FROM v WHERE raw_value IS NOT NULL
"""


# The time-parsing rule in DuckDB SQL: the same layouts as
# tidewater.functions.parsing.parse_timestamp (no back-references, so the two
# day-month separators are separate patterns).
_SQL_ISO = (r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:[.]([0-9]+))?)?"
            r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?")
_SQL_YMD = r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})"
_SQL_AB = [r"([0-9]{1,2})[.]([0-9]{1,2})[.]([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2}))?",
           r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{2}))?"]


def _sql_ts_build(y: str, mo: str, d: str, h: str, mi: str, sec: str, frac: str) -> str:
    def num(x: str) -> str:
        return f"coalesce(nullif({x}, ''), '0')"

    text = (f"lpad({y}, 4, '0') || '-' || lpad({mo}, 2, '0') || '-' || lpad({d}, 2, '0') || ' ' || "
            f"lpad({num(h)}, 2, '0') || ':' || lpad({num(mi)}, 2, '0') || ':' || lpad({num(sec)}, 2, '0') || '.' || "
            f"rpad(substr({frac}, 1, 6), 6, '0')")
    return (f"CASE WHEN try_cast({y} AS INTEGER) >= 1 AND try_cast({num(h)} AS INTEGER) < 24 "
            f"AND try_cast({num(mi)} AS INTEGER) < 60 AND try_cast({num(sec)} AS INTEGER) < 60 "
            f"THEN try_cast({text} AS TIMESTAMP) END")


def _sql_ts(col: str) -> str:
    s = f"upper({_sql_strip(col)})"

    def g(pattern: str, i: int) -> str:
        return f"regexp_extract({s}, '^{pattern}$', {i})"

    iso = _sql_ts_build(*(g(_SQL_ISO, i) for i in range(1, 8)))
    ymd = _sql_ts_build(g(_SQL_YMD, 1), g(_SQL_YMD, 2), g(_SQL_YMD, 3), "''", "''", "''", "''")
    parts = [f"CASE WHEN regexp_full_match({s}, '{_SQL_ISO}') THEN {iso} END",
             f"CASE WHEN regexp_full_match({s}, '{_SQL_YMD}') THEN {ymd} END"]
    for pat in _SQL_AB:
        a, b, y, h, mi = (g(pat, i) for i in range(1, 6))
        month_first = _sql_ts_build(y, a, b, h, mi, "''", "''")
        day_first = _sql_ts_build(y, b, a, h, mi, "''", "''")
        parts.append(f"CASE WHEN regexp_full_match({s}, '{pat}') THEN coalesce({month_first}, {day_first}) END")
    return f"coalesce({', '.join(parts)})"


PARSE_TIMESTAMP_MAP_SQL = f"""
WITH v AS (SELECT created_at AS raw_ts FROM raw_customers UNION SELECT order_timestamp FROM raw_orders
           UNION SELECT payment_timestamp FROM raw_payments UNION SELECT event_timestamp FROM raw_events)
SELECT raw_ts, {_sql_ts('raw_ts')} AS ts FROM v WHERE raw_ts IS NOT NULL
"""

CLEAN_EVENTS_SQL = f"""
WITH parsed AS (
  SELECT {_sql_clean_id('event_id')} AS event_id, {_sql_clean_id('customer_id')} AS customer_id,
         nullif(lower({_sql_strip('event_type')}), '') AS event_type,
         {_sql_ts('event_timestamp')} AS event_timestamp, {_sql_clean_id('product_id')} AS product_id, line_no
  FROM raw_events WHERE event_id IS DISTINCT FROM 'BAD_ID'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY line_no) AS rn FROM parsed
)
SELECT event_id, customer_id, event_type, event_timestamp, product_id, line_no
FROM ranked WHERE rn = 1 AND event_id IS NOT NULL AND event_timestamp IS NOT NULL
"""


def _sql_money(col: str) -> str:
    s = _sql_strip(col)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?') "
            f"THEN try_cast({s} AS DECIMAL(20,8)) END")


def _sql_first(parsed: str, key: str, cols: str, where: str) -> str:
    return (f"WITH parsed AS ({parsed}), ranked AS (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY line_no) AS rn FROM parsed) SELECT {cols} FROM ranked WHERE rn = 1 AND {where}")


CLEAN_CUSTOMERS_SQL = _sql_first(
    f"SELECT {_sql_clean_id('customer_id')} AS customer_id, nullif({_sql_strip('full_name')}, '') AS full_name, "
    f"nullif(lower({_sql_strip('email')}), '') AS email, nullif({_sql_strip('phone')}, '') AS phone, "
    f"nullif({_sql_strip('city')}, '') AS city, {_sql_ts('created_at')} AS created_at, line_no FROM raw_customers",
    "customer_id", "customer_id, full_name, email, phone, city, created_at, line_no", "customer_id IS NOT NULL")

CLEAN_ORDERS_SQL = _sql_first(
    f"SELECT {_sql_clean_id('order_id')} AS order_id, {_sql_clean_id('customer_id')} AS customer_id, "
    f"{_sql_clean_id('product_id')} AS product_id, "
    f"coalesce(try_cast(trunc({_sql_money('quantity')}) AS INTEGER), 0) AS quantity, "
    f"{_sql_money('unit_price')} AS unit_price, nullif(upper({_sql_strip('currency')}), '') AS currency, "
    f"{_sql_ts('order_timestamp')} AS order_timestamp, nullif({_sql_strip('status')}, '') AS status, line_no "
    f"FROM raw_orders",
    "order_id", "order_id, customer_id, product_id, quantity, unit_price, currency, order_timestamp, status, line_no",
    "order_id IS NOT NULL AND product_id IS NOT NULL AND order_timestamp IS NOT NULL AND quantity >= 0 "
    "AND unit_price >= 0")

CLEAN_PAYMENTS_SQL = _sql_first(
    f"SELECT {_sql_clean_id('payment_id')} AS payment_id, {_sql_clean_id('order_id')} AS order_id, "
    f"nullif({_sql_strip('payment_method')}, '') AS payment_method, {_sql_money('amount')} AS amount, "
    f"nullif(upper({_sql_strip('currency')}), '') AS currency, {_sql_ts('payment_timestamp')} AS payment_timestamp, "
    f"line_no FROM raw_payments",
    "payment_id", "payment_id, order_id, payment_method, amount, currency, payment_timestamp, line_no",
    "payment_id IS NOT NULL AND payment_timestamp IS NOT NULL AND amount >= 0")

LOAD_DIM_CUSTOMER_SQL = f"""
WITH cc AS ({CLEAN_CUSTOMERS_SQL})
SELECT 'UNKNOWN' AS customer_id, 'Unknown Customer' AS full_name, NULL AS email, NULL AS city,
       CAST(NULL AS TIMESTAMP) AS created_at
UNION ALL
SELECT customer_id, full_name, email, city, created_at FROM cc
WHERE created_at > TIMESTAMP '1900-01-01 00:00:00' AND customer_id <> 'UNKNOWN'
"""

LOAD_FACT_ORDER_SQL = f"""
WITH co AS ({CLEAN_ORDERS_SQL}), dc AS ({LOAD_DIM_CUSTOMER_SQL}), dp AS ({LOAD_DIM_PRODUCT_SQL})
SELECT co.order_id, CASE WHEN dc.customer_id IS NULL THEN 'UNKNOWN' ELSE co.customer_id END AS customer_id,
       CASE WHEN dp.product_id IS NULL THEN 'UNKNOWN' ELSE co.product_id END AS product_id,
       CAST(co.order_timestamp AS DATE) AS date_id, co.quantity, CAST(co.unit_price AS DECIMAL(10,2)) AS unit_price,
       CAST(co.quantity * co.unit_price AS DECIMAL(10,2)) AS total_amount, co.status
FROM co LEFT JOIN dc ON co.customer_id = dc.customer_id LEFT JOIN dp ON co.product_id = dp.product_id
WHERE co.order_timestamp > TIMESTAMP '1900-01-01 00:00:00'
"""

TOP_CUSTOMERS_SQL = f"""
WITH f AS ({LOAD_FACT_ORDER_SQL}), dc AS ({LOAD_DIM_CUSTOMER_SQL})
SELECT dc.customer_id, dc.full_name, CAST(sum(f.total_amount) AS DECIMAL(20,2)) AS total_spent
FROM f JOIN dc ON f.customer_id = dc.customer_id
GROUP BY dc.customer_id, dc.full_name ORDER BY total_spent DESC, dc.customer_id LIMIT 10
"""

MONTHLY_REVENUE_SQL = f"""
WITH f AS ({LOAD_FACT_ORDER_SQL})
SELECT CAST(year(date_id) AS INTEGER) AS year, CAST(month(date_id) AS INTEGER) AS month,
       monthname(date_id) AS month_name, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM f GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

TOP_PRODUCTS_SQL = f"""
WITH f AS ({LOAD_FACT_ORDER_SQL}), dp AS ({LOAD_DIM_PRODUCT_SQL})
SELECT dp.product_id, dp.product_name, dp.category, CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold,
       CAST(count(DISTINCT f.order_id) AS BIGINT) AS number_of_orders
FROM f JOIN dp ON f.product_id = dp.product_id
GROUP BY dp.product_id, dp.product_name, dp.category
ORDER BY total_quantity_sold DESC, dp.product_id LIMIT 10
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""
WITH f AS ({LOAD_FACT_ORDER_SQL}), dc AS ({LOAD_DIM_CUSTOMER_SQL})
SELECT dc.customer_id, dc.full_name, dc.email, dc.created_at FROM dc
WHERE dc.customer_id <> 'UNKNOWN' AND NOT EXISTS (SELECT 1 FROM f WHERE f.customer_id = dc.customer_id)
ORDER BY dc.customer_id
"""

ORDER_JOURNEYS_SQL = f"""
WITH co AS ({CLEAN_ORDERS_SQL}), ce AS ({CLEAN_EVENTS_SQL}),
times AS (SELECT customer_id, order_timestamp AS t, min(order_id) AS order_id FROM co GROUP BY 1, 2),
led AS (SELECT times.order_id, ce.product_id, ce.event_timestamp AS t
        FROM ce ASOF JOIN times ON ce.customer_id = times.customer_id AND ce.event_timestamp <= times.t)
SELECT co.order_id, co.customer_id, co.order_timestamp, count(led.order_id) AS events,
       count(*) FILTER (led.product_id = co.product_id) AS product_events, min(led.t) AS first_event
FROM co LEFT JOIN led ON led.order_id = co.order_id
GROUP BY 1, 2, 3
"""

LOAD_DIM_DATE_SQL = f"""
WITH co AS ({CLEAN_ORDERS_SQL}), cp AS ({CLEAN_PAYMENTS_SQL}), ce AS ({CLEAN_EVENTS_SQL}),
d AS (SELECT CAST(order_timestamp AS DATE) AS date_id FROM co UNION SELECT CAST(payment_timestamp AS DATE) FROM cp
      UNION SELECT CAST(event_timestamp AS DATE) FROM ce)
SELECT date_id, CAST(year(date_id) AS INTEGER) AS year, CAST(quarter(date_id) AS INTEGER) AS quarter,
       CAST(month(date_id) AS INTEGER) AS month, CAST(day(date_id) AS INTEGER) AS day,
       CAST(isodow(date_id) AS INTEGER) AS day_of_week, dayname(date_id) AS day_name, monthname(date_id) AS month_name
FROM d WHERE date_id IS NOT NULL
"""

LOAD_FACT_EVENT_SQL = f"""
WITH ce AS ({CLEAN_EVENTS_SQL}), dc AS ({LOAD_DIM_CUSTOMER_SQL}), dp AS ({LOAD_DIM_PRODUCT_SQL})
SELECT ce.event_id, CASE WHEN dc.customer_id IS NULL THEN 'UNKNOWN' ELSE ce.customer_id END AS customer_id,
       CASE WHEN dp.product_id IS NULL THEN 'UNKNOWN' ELSE ce.product_id END AS product_id,
       CAST(ce.event_timestamp AS DATE) AS date_id, ce.event_type
FROM ce LEFT JOIN dc ON ce.customer_id = dc.customer_id LEFT JOIN dp ON ce.product_id = dp.product_id
WHERE ce.event_timestamp > TIMESTAMP '1900-01-01 00:00:00'
"""

LOAD_FACT_PAYMENT_SQL = f"""
WITH cp AS ({CLEAN_PAYMENTS_SQL}), co AS ({CLEAN_ORDERS_SQL}), dc AS ({LOAD_DIM_CUSTOMER_SQL})
SELECT cp.payment_id, cp.order_id, CASE WHEN dc.customer_id IS NULL THEN 'UNKNOWN' ELSE co.customer_id END AS customer_id,
       CAST(cp.payment_timestamp AS DATE) AS date_id, CAST(cp.amount AS DECIMAL(10,2)) AS amount, cp.currency,
       cp.payment_method
FROM cp LEFT JOIN co ON cp.order_id = co.order_id LEFT JOIN dc ON co.customer_id = dc.customer_id
WHERE cp.payment_timestamp > TIMESTAMP '1900-01-01 00:00:00'
"""

HIGH_WATER_MARKS_SQL = f"""
WITH cc AS ({CLEAN_CUSTOMERS_SQL}), co AS ({CLEAN_ORDERS_SQL}), cp AS ({CLEAN_PAYMENTS_SQL}), ce AS ({CLEAN_EVENTS_SQL})
SELECT 'dim_customer' AS table_name, coalesce(max(created_at) FILTER (WHERE created_at > TIMESTAMP '1900-01-01'),
       TIMESTAMP '1900-01-01') AS last_load_date FROM cc
UNION ALL SELECT 'fact_order', coalesce(max(order_timestamp), TIMESTAMP '1900-01-01') FROM co
UNION ALL SELECT 'fact_payment', coalesce(max(payment_timestamp), TIMESTAMP '1900-01-01') FROM cp
UNION ALL SELECT 'fact_event', coalesce(max(event_timestamp), TIMESTAMP '1900-01-01') FROM ce
"""

CLEANING_AUDIT_SQL = f"""
SELECT entity, rows_in, rows_kept, rows_in - rows_kept AS rows_dropped FROM (
  SELECT 'customers' AS entity, (SELECT count(*) FROM raw_customers) AS rows_in,
         (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL})) AS rows_kept
  UNION ALL SELECT 'products', (SELECT count(*) FROM raw_products), (SELECT count(*) FROM ({CLEAN_PRODUCTS_SQL}))
  UNION ALL SELECT 'orders', (SELECT count(*) FROM raw_orders), (SELECT count(*) FROM ({CLEAN_ORDERS_SQL}))
  UNION ALL SELECT 'payments', (SELECT count(*) FROM raw_payments), (SELECT count(*) FROM ({CLEAN_PAYMENTS_SQL}))
  UNION ALL SELECT 'events', (SELECT count(*) FROM raw_events), (SELECT count(*) FROM ({CLEAN_EVENTS_SQL})))
"""

STAGE_TABLES_SQL = f"""
SELECT 'stg_customers' AS table_name, (SELECT count(*) FROM ({CLEAN_CUSTOMERS_SQL})) AS row_count
UNION ALL SELECT 'stg_products', (SELECT count(*) FROM ({CLEAN_PRODUCTS_SQL}))
UNION ALL SELECT 'stg_orders', (SELECT count(*) FROM ({CLEAN_ORDERS_SQL}))
UNION ALL SELECT 'stg_payments', (SELECT count(*) FROM ({CLEAN_PAYMENTS_SQL}))
UNION ALL SELECT 'stg_events', (SELECT count(*) FROM ({CLEAN_EVENTS_SQL}))
"""

LOAD_WAREHOUSE_SQL = f"""
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM ({LOAD_DIM_CUSTOMER_SQL})) AS rows_inserted
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM ({LOAD_DIM_PRODUCT_SQL}))
UNION ALL SELECT 'dim_date', (SELECT count(*) FROM ({LOAD_DIM_DATE_SQL}))
UNION ALL SELECT 'fact_order', (SELECT count(*) FROM ({LOAD_FACT_ORDER_SQL}))
UNION ALL SELECT 'fact_payment', (SELECT count(*) FROM ({LOAD_FACT_PAYMENT_SQL}))
UNION ALL SELECT 'fact_event', (SELECT count(*) FROM ({LOAD_FACT_EVENT_SQL}))
"""

MONTHLY_REVENUE_STREAM_SQL = f"""
WITH co AS ({CLEAN_ORDERS_SQL})
SELECT strftime(order_timestamp, '%Y-%m') AS year_month,
       CAST(sum(CAST(quantity * unit_price AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS revenue, count(*) AS orders
FROM co GROUP BY 1 ORDER BY 1
"""
