"""Matching records by folded names and by equal attributes, in linear space.

Group minimums are aggregates joined back to the rows, so a name shared by a
third of all rows is combined map-side instead of sorted in one task.  Groups of
equal products are described by size, least id and pair count; the pairs
themselves are never listed, since their number grows with the square of a
group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import fold_lookalikes


def canonical_by_name(df: DataFrame, id_col: str, name_col: str, keep_name: bool = True) -> DataFrame:
    """Add ``clean_name`` (look-alike folded) and ``new_id``, the least id with that name."""
    folded = df.select(id_col, name_col, fold_lookalikes(name_col).alias("clean_name"))
    least = folded.groupBy("clean_name").agg(F.min(id_col).alias("new_id"))
    out = folded.join(least, "clean_name")
    cols = [id_col] + ([name_col] if keep_name else []) + ["clean_name", "new_id"]
    return out.select(*cols)


def duplicate_groups(products: DataFrame, name_col: str = "product_name", category_col: str = "category",
                     id_col: str = "product_id") -> DataFrame:
    """Groups of two or more records with equal name and category (null matching null).

    Output: name, category, size, least id (text order) and the number of
    unordered pairs in the group, size * (size - 1) / 2.
    """
    groups = products.groupBy(name_col, category_col).agg(
        F.count(F.lit(1)).alias("size"), F.min(id_col).alias("min_id"))
    return groups.where(F.col("size") >= 2).select(
        name_col, category_col, F.col("size").cast("bigint"), "min_id",
        (F.col("size") * (F.col("size") - 1) / 2).cast("bigint").alias("pairs"))
