"""Exact global ranks and top fractions without a single-partition window.

A window with no partition key runs in one task.  ``global_row_number`` instead
sorts with range partitioning, numbers rows inside each sorted partition, and
adds per-partition offsets.  The offsets table has one row per partition, a size
fixed by the plan and not by the data, so broadcasting it is safe.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", checkpoint: bool = True) -> DataFrame:
    """Add a 1-based row number in the given total order.

    ``order`` must be a total order (end it with a unique column), otherwise tied
    rows are numbered in an arbitrary order.  The sorted, numbered rows are
    checkpointed into the session's shared checkpoint folder, so the partition
    counts and the numbered rows come from one materialised sort even if an
    executor is lost in between.
    """
    numbered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.select(
        "*",
        F.shiftrightunsigned("_mid", _LOCAL_BITS).alias("_pid"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_pos"),
    ).drop("_mid")
    if checkpoint:
        numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, safe for an unpartitioned window.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = numbered.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("bigint")).drop("_pid", "_pos", "_off")


def fraction_size(fraction: float | str | Decimal, n: int) -> int:
    """ceil(fraction * n) computed in exact decimal arithmetic (0.07 * 100 is 7)."""
    return int(math.ceil(Decimal(str(fraction)) * n))


def top_fraction(df: DataFrame, order: list[Column], fraction: float = 0.2, name: str = "rank") -> DataFrame:
    """Exactly ceil(fraction * n) first rows of ``df`` in ``order``, with their ranks."""
    n = df.count()
    k = fraction_size(fraction, n)
    return global_row_number(df, order, name).where(F.col(name) <= k)


def highest_fraction(df: DataFrame, score: str, tie: str, fraction: float = 0.2) -> DataFrame:
    """The ceil(fraction * n) rows with the highest score, equal scores by the smallest ``tie``.

    A histogram of the scores tells the lowest score that gets in and how many of its rows
    do.  Only those rows are ranked; all others are a plain filter.  Scores are counts, so
    the histogram is short: counts of n events take at most sqrt(2 n) values.
    """
    histogram = df.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    k = fraction_size(fraction, histogram.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0])
    down_to = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lowest = histogram.withColumn("_to", F.sum("_n").over(down_to)).where(F.col("_to") >= k).orderBy(F.col("_to")).first()
    if lowest is None or k == 0:
        return df.limit(0)
    ties = df.where(F.col(score) == lowest[score])
    if lowest["_to"] > k:
        wanted = k - (lowest["_to"] - lowest["_n"])
        ties = global_row_number(ties, [F.col(tie).asc()], "_rank").where(F.col("_rank") <= wanted).drop("_rank")
    return df.where(F.col(score) > lowest[score]).unionByName(ties)
