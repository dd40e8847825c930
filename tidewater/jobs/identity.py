"""Identity jobs: id-link resolution, look-alike name matching, duplicate groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.jobs.sales import CLEAN_CUSTOMERS_SQL, CLEAN_PRODUCTS_SQL
from tidewater.operators import cleaning, components, matching
from tidewater.operators.lookup import left_lookup
from tidewater.sources.tables import fresh_dir, read_drop, read_table


def resolve_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every id of the link table mapped to its component's least id; 0 is an ordinary id."""
    return components.resolve_links(read_table(spark, tables_dir, "user_ids"))


def resolve_ids_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every nonzero id mapped to its component's least id; 0 means "no link"."""
    return components.resolve_links(read_table(spark, tables_dir, "user_ids"), sentinel=0)


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return components.component_sizes(read_table(spark, tables_dir, "user_ids"), sentinel=0)


def merge_listener_ids(spark: SparkSession, tables_dir: str, log_dir: str | None = None) -> DataFrame:
    """Rewrite the listening log with merged user ids; the plays of each person.

    The whole log is written to ``log_dir`` with each user id replaced by the least id it is
    linked with; plays without a user keep their null.  The summary is built from one row
    per user id.
    """
    plays = read_table(spark, tables_dir, "listening_logs")
    path = fresh_dir(spark, "linked-ids")
    resolve_ids_sentinel(spark, tables_dir).select(F.col("id"), F.col("new_id").alias("person_id")).write.parquet(path)
    people = spark.read.parquet(path)
    person = F.coalesce("person_id", "user_id")
    merged = left_lookup(plays, "user_id", people, "id", "person_id")
    merged.withColumn("user_id", person).select(*plays.columns).write.parquet(log_dir or fresh_dir(spark, "merged-log"))

    users = plays.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"), F.min("listen_time").alias("first"), F.max("listen_time").alias("last"))
    return users.join(people, users["user_id"] == people["id"], "left").groupBy(person.alias("person_id")).agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("plays").alias("plays"), F.min("first").alias("first_listen"),
        F.max("last").alias("last_listen"))


def canonical_id_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    artists = read_table(spark, tables_dir, "artists")
    return matching.canonical_by_name(artists, "artist_id", "name")


def customer_name_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = cleaning.clean_customers(read_drop(spark, tables_dir, "customers"))
    return matching.canonical_by_name(customers, "customer_id", "full_name", keep_name=False)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = cleaning.clean_products(read_drop(spark, tables_dir, "products"))
    return matching.duplicate_groups(products)


# Reference SQL (DuckDB) for the artist name matching job.
CANONICAL_ID_BY_NAME_SQL = """
WITH f AS (
  SELECT artist_id, name,
         translate(lower(coalesce(name, '')), 'abcehkmoptxyuin', 'авсенкмортхууип') AS clean_name
  FROM artists
)
SELECT artist_id, name, clean_name, min(artist_id) OVER (PARTITION BY clean_name) AS new_id
FROM f ORDER BY artist_id
"""

# Reference SQL (DuckDB) for the duplicate product groups job.
DUPLICATE_GROUPS_SQL = f"""
WITH cp AS ({CLEAN_PRODUCTS_SQL})
SELECT product_name, category, count(*) AS size, min(product_id) AS min_id,
       count(*) * (count(*) - 1) // 2 AS pairs
FROM cp GROUP BY product_name, category HAVING count(*) >= 2
"""

# Reference SQL (DuckDB) for the customer name matching job.
CUSTOMER_NAME_CANONICAL_SQL = f"""
WITH cc AS ({CLEAN_CUSTOMERS_SQL}),
f AS (SELECT customer_id,
             translate(lower(coalesce(full_name, '')), 'abcehkmoptxyuin', 'авсенкмортхууип') AS clean_name FROM cc)
SELECT customer_id, clean_name, min(customer_id) OVER (PARTITION BY clean_name) AS new_id FROM f
"""
