"""Calendar attributes of a date, as held by the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column | str) -> list[Column]:
    """year, quarter, month, day, ISO day of week (Monday 1) and full English
    day and month names of a date column."""
    d = F.col(d) if isinstance(d, str) else d
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
    ]


def year_month(ts: Column | str) -> Column:
    """'yyyy-MM' text of a time."""
    return F.date_format(ts, "yyyy-MM")
