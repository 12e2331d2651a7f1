"""Calendar days and tumbling buckets that restart at midnight.

Event times are wall-clock ``timestamp_ntz`` values, so nothing here depends on
the session time zone.  ``F.window`` is not used: it aligns buckets to the
epoch, which differs from midnight-aligned buckets whenever the width does not
divide a day, and it cannot take the width from a column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_day(ts="date_created") -> Column:
    """Calendar day of a wall-clock timestamp."""
    return _col(ts).cast("date")


def second_of_day(ts="date_created") -> Column:
    """Whole seconds since midnight; the fraction of a second is dropped."""
    ts = _col(ts)
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def bucket_start(ts: str = "date_created", width="m_window") -> Column:
    """Start of the ``width``-second bucket holding ``ts``, counted from midnight.

    A day's last bucket may be shorter; a width over a day puts the whole day in
    the midnight bucket.  ``width`` is a column name or a whole number.
    """
    t = f"(hour(`{ts}`) * 3600 + minute(`{ts}`) * 60 + second(`{ts}`))"
    w = str(int(width)) if isinstance(width, int) else f"`{width}`"
    return F.expr(f"timestampadd(SECOND, {t} - {t} % {w}, CAST(CAST(`{ts}` AS DATE) AS TIMESTAMP_NTZ))")


def on_days(ts: str, first_day: dt.date, last_day: dt.date) -> Column:
    """Event time falls on a day in ``[first_day, last_day]``.

    Written against the bare column so the bounds reach the Parquet scan.
    """
    after = (last_day + dt.timedelta(days=1)).isoformat()
    return F.expr(
        f"`{ts}` >= TIMESTAMP_NTZ '{first_day.isoformat()} 00:00:00' AND `{ts}` < TIMESTAMP_NTZ '{after} 00:00:00'"
    )


def day_lit(day: dt.date) -> Column:
    return F.lit(day).cast("date")
