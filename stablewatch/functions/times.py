"""Points in time as columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc(value: dt.date | dt.datetime) -> Column:
    """A timestamp literal for a UTC date (its first moment) or time. A plain
    datetime would be read in the time zone of the machine that builds the plan."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)).cast("timestamp")
