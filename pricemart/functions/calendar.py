"""Calendar attributes of a day, as stored in the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def calendar_columns(date_col: str = "date_id") -> list[Column]:
    """Columns of a ``dim_date`` row for ``date_col``.

    Month and weekday names are the full English names; the weekend is Saturday and Sunday
    (``weekday`` counts Monday as 0).
    """
    d = F.col(date_col)
    month = F.month(d)
    return [
        d.alias("date_id"),
        F.dayofmonth(d).cast("int").alias("day"),
        month.cast("int").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        (F.floor((month - 1) / 3) + 1).cast("int").alias("quarter"),
        F.year(d).cast("int").alias("year"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]
