"""Retention of landed data: only landings younger than a given age count.

Landed files expire after one day.  The filter keeps rows whose landing
time is within ``days`` before ``as_of``; when the rows carry a
``landed_date`` partition column, a bound on it is added too, so a scan of
date-partitioned storage skips expired partitions.  Nothing is deleted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RETENTION_DAYS = 1


def retention_filter(df: DataFrame, as_of: dt.datetime, days: int = RETENTION_DAYS,
                     time_col: str = "landed_at", date_col: str = "landed_date") -> DataFrame:
    """Rows landed after ``as_of - days`` (and not after ``as_of``).  A
    time without a zone is the machine's own, as Spark returns it; landing
    dates are UTC."""
    start = as_of - dt.timedelta(days=days)
    out = df.where((F.col(time_col) > F.lit(start)) & (F.col(time_col) <= F.lit(as_of)))
    if date_col in df.columns:
        out = out.where(F.col(date_col) >= F.lit(start.astimezone(dt.UTC).date()))
    return out
