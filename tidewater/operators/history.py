"""Versions of records whose fields change between deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def version_history(rows: DataFrame, key: str, fields: list[str], day: str = "batch_day", order: str = "line_no") -> DataFrame:
    """One row for each version of a record: (key, version, fields, valid_from, valid_to).

    Of several rows of a key on one day the last one counts (greatest ``order``).  A version
    starts where any of ``fields`` differs from the day before it in the key's history; null
    equals null, and a return to earlier values is a new version.  ``valid_to`` is null for
    the latest one.  Rows without a key are left out.
    """
    last = F.max(F.struct(order, F.struct(*fields).alias("fields"))).alias("last")
    # Reduced before the shuffle to a row per day, so a frequent key stays short.
    days = rows.where(F.col(key).isNotNull()).groupBy(key, day).agg(last).select(key, day, "last.fields")
    by_day = Window.partitionBy(key).orderBy(day)
    changed = F.row_number().over(by_day) == 1
    for field in fields:
        value = F.col(f"fields.{field}")
        changed = changed | ~value.eqNullSafe(F.lag(value).over(by_day))
    starts = days.withColumn("_new", changed).where("_new")
    return starts.select(
        key, F.row_number().over(by_day).alias("version"), *[F.col(f"fields.{f}").alias(f) for f in fields],
        F.col(day).alias("valid_from"), F.lead(day).over(by_day).alias("valid_to"))
