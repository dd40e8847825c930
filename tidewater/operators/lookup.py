"""Look up a value for every row of a large table with very frequent keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than this share of the rows is frequent; there are at most 1 / SHARE of them.
SHARE = 0.001


def left_lookup(rows: DataFrame, key: str, table: DataFrame, table_key: str, value: str) -> DataFrame:
    """Add ``value`` of the row of ``table`` with the same key, or null.

    ``table`` has each key once.  Rows with a frequent key would meet in one task, so they
    look up a copy of their few table rows where they are; only the others are shuffled.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = counts.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
    frequent = counts.where(F.col("_n") > SHARE * total).select("_key")
    values = table.select(F.col(table_key).alias("_key"), F.col(value))
    found = F.broadcast(frequent.join(values, "_key", "left").withColumn("_frequent", F.lit(True)))
    marked = rows.join(found, F.col(key) == F.col("_key"), "left").drop("_key")
    rest = marked.where(F.col("_frequent").isNull() & F.col(key).isNotNull()).drop(value)
    looked_up = rest.join(values, F.col(key) == F.col("_key"), "left").drop("_key")
    return marked.where(F.col("_frequent") | F.col(key).isNull()).unionByName(looked_up).drop("_frequent")
