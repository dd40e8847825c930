"""What customers and listeners did next: journeys to an order, retention, songs played in a row.

A single customer or listener may hold a large share of all rows.  Rows are therefore put
in order per person and day; what crosses the end of a day is found in a table with one
row per person and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

_PERSON_DAY = ["person", "day"]


def order_journeys(orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row per cleaned order with the events that led to it.

    An event belongs to its customer's first order at or after its time, of several at that
    time to the least ``order_id``; events after the last order belong to none.
    """
    order = F.struct(F.col("order_timestamp").alias("at"), "order_id", "product_id")
    bought = orders.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("person"), F.col("order_timestamp").alias("at"), "product_id", order.alias("order"))
    seen = events.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("person"), F.col("event_timestamp").alias("at"), "product_id",
        F.lit(None).cast(bought.schema["order"].dataType).alias("order"))
    # Backwards in time, so that the last order seen is the next one; at equal times orders come first.
    backwards = Window.partitionBy(*_PERSON_DAY).orderBy(
        F.col("at").desc(), F.col("order").isNotNull().desc(), F.col("order.order_id").desc())
    rows = bought.unionByName(seen).withColumn("day", F.to_date("at")).withColumn(
        "next", F.last("order", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    found = rows.where(F.col("order").isNull())
    later_days = Window.partitionBy("person").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*_PERSON_DAY).agg(F.min("order").alias("first")).select(
        *_PERSON_DAY, F.last("first", ignorenulls=True).over(later_days).alias("later"))

    same_day = found.where(F.col("next").isNotNull()).groupBy(F.col("next.order_id").alias("_order")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("product_id") == F.col("next.product_id")).alias("product_events"),
        F.min("at").alias("first_event"))
    # Events without an order on their day are summed up per product before they meet the next day's order.
    waiting = found.where(F.col("next").isNull()).groupBy(*_PERSON_DAY, "product_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("at")).join(days.where("later IS NOT NULL"), _PERSON_DAY)
    late = waiting.groupBy(F.col("later.order_id").alias("_order")).agg(
        F.sum("n").alias("events"),
        F.sum(F.when(F.col("product_id") == F.col("later.product_id"), F.col("n")).otherwise(0)).alias("product_events"),
        F.min("at").alias("first_event"))
    led = same_day.unionByName(late).groupBy("_order").agg(
        F.sum("events").alias("events"), F.sum("product_events").alias("product_events"), F.min("first_event").alias("first_event"))
    return orders.select("order_id", "customer_id", "order_timestamp").join(led, F.col("order_id") == F.col("_order"), "left").select(
        "order_id", "customer_id", "order_timestamp", F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("product_events", F.lit(0)).alias("product_events"), "first_event")


def listener_retention(logs: DataFrame) -> DataFrame:
    """Listeners and plays per starting month and later month; plays without user or time are left out."""
    months = logs.where("user_id IS NOT NULL AND listen_time IS NOT NULL").groupBy(
        "user_id", F.trunc("listen_time", "month").alias("month_start")).agg(F.count(F.lit(1)).alias("plays"))
    started = months.withColumn("cohort_month", F.min("month_start").over(Window.partitionBy("user_id")))
    counts = started.groupBy("cohort_month", "month_start").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("plays").alias("plays"))
    # Everyone of a cohort listens in its first month.
    size = F.max(F.when(F.col("month_start") == F.col("cohort_month"), F.col("listeners"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "month_start", size.alias("cohort_size"), "listeners", "plays")


def next_songs(logs: DataFrame, places: int = 10) -> DataFrame:
    """The songs most often played right after each song, by the same listener.

    Plays at the same time are in order of ``song_id``; a song after itself doesn't count.
    """
    plays = logs.where("user_id IS NOT NULL AND listen_time IS NOT NULL").select(
        F.col("user_id").alias("person"), F.to_date("listen_time").alias("day"), F.col("listen_time").alias("at"), "song_id")
    within = plays.select("song_id", F.lead("song_id").over(
        Window.partitionBy(*_PERSON_DAY).orderBy("at", "song_id")).alias("next_song_id"))
    play = F.struct("at", "song_id")
    days = plays.groupBy(*_PERSON_DAY).agg(F.min(play).alias("first"), F.max(play).alias("last"))
    between = days.select(F.col("last.song_id").alias("song_id"), F.lead("first.song_id").over(
        Window.partitionBy("person").orderBy("day")).alias("next_song_id"))
    times = within.unionByName(between).where("song_id <> next_song_id").groupBy("song_id", "next_song_id").agg(
        F.count(F.lit(1)).alias("times"))
    place = F.row_number().over(Window.partitionBy("song_id").orderBy(F.col("times").desc(), "next_song_id"))
    return times.withColumn("place", place).where(F.col("place") <= places).select("song_id", "place", "next_song_id", "times")


LISTENER_RETENTION_SQL = """
WITH p AS (SELECT user_id, CAST(date_trunc('month', listen_time) AS DATE) AS m FROM listening_logs
           WHERE user_id IS NOT NULL AND listen_time IS NOT NULL),
c AS (SELECT user_id, min(m) AS cohort FROM p GROUP BY 1),
s AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1)
SELECT c.cohort AS cohort_month, p.m AS month_start, any_value(s.n) AS cohort_size,
       count(DISTINCT p.user_id) AS listeners, count(*) AS plays
FROM p JOIN c USING (user_id) JOIN s ON s.cohort = c.cohort
GROUP BY 1, 2
"""

NEXT_SONGS_SQL = """
WITH t AS (SELECT song_id, lead(song_id) OVER (PARTITION BY user_id ORDER BY listen_time, song_id) AS next_song_id
           FROM listening_logs WHERE user_id IS NOT NULL AND listen_time IS NOT NULL),
n AS (SELECT song_id, next_song_id, count(*) AS times FROM t WHERE song_id <> next_song_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY times DESC, next_song_id) AS place FROM n)
SELECT song_id, CAST(place AS INTEGER) AS place, next_song_id, times FROM r WHERE place <= 10
"""
