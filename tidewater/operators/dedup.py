"""Keep the first record of every key, in delivery order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str | list[str], order: str = "line_no", whole: bool = False) -> DataFrame:
    """One row per key value: the row with the smallest ``order`` value.

    A null key is one key of its own.  ``order`` must be unique, which makes the
    result deterministic.  Every column is an aggregate of its own, so Spark reads and
    parses only those that are used later, and combines rows map-side before the
    shuffle: a key that holds a third of all rows costs one row per map task.

    ``whole`` is for callers that use every column, such as those that store the rows: a
    row is then one aggregate, which moves a third fewer bytes.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order]
    if whole:
        first = df.groupBy(*keys).agg(F.min(F.struct(order, *rest)).alias("_first"))
        return first.select(*[c if c in keys else F.col("_first")[c].alias(c) for c in df.columns])
    out = df.groupBy(*keys).agg(F.min(order).alias(order), *[F.min_by(c, order).alias(c) for c in rest])
    return out.select(*df.columns)
