"""Row selection: event days, load days, countries, listed accounts, ranges.

Day bounds compare bare columns with literals, so Catalyst pushes them into the
Parquet scan (and prunes ``data_load_date`` partitions when the log is stored
partitioned by load day).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.labels import DEFAULT_COUNTRIES
from tidemark.functions.timeparts import day_lit, on_days
from tidemark.spec import DayRange

# Allow-lists with at most this many rows are broadcast to every task; longer
# lists take a salted shuffle join instead.
BROADCAST_ID_LIMIT = 2_000_000
# Spread of one account's rows over tasks in the shuffle join.
ID_SALT_BUCKETS = 32


def keep_event_days(df: DataFrame, first_day: dt.date, last_day: dt.date, ts: str = "date_created") -> DataFrame:
    """Rows whose event falls on a day in ``[first_day, last_day]``; NULL times drop."""
    return df.where(on_days(ts, first_day, last_day))


def keep_load_days(df: DataFrame, first_day: dt.date, last_load_day: dt.date, col: str = "data_load_date") -> DataFrame:
    """Rows loaded on a day in ``[first_day, last_load_day]``; NULL load days drop."""
    return df.where(F.col(col).between(day_lit(first_day), day_lit(last_load_day)))


def keep_range(df: DataFrame, r: DayRange) -> DataFrame:
    return keep_load_days(keep_event_days(df, r.first_day, r.last_day), r.first_day, r.last_load_day)


def keep_countries(df: DataFrame, countries: Sequence[str] = DEFAULT_COUNTRIES, col: str = "to_cc") -> DataFrame:
    """Rows whose destination code equals a listed code exactly (case and blanks count)."""
    return df.where(F.col(col).isin(list(countries)))


def _salt(df: DataFrame, buckets: int) -> F.Column:
    # Deterministic, so a recomputed task routes every row to the same place.
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))


def keep_listed_accounts(
    df: DataFrame,
    ids: DataFrame,
    account_col: str = "account_sid",
    id_col: str = "id",
    broadcast_limit: int = BROADCAST_ID_LIMIT,
    salt_buckets: int = ID_SALT_BUCKETS,
) -> DataFrame:
    """Rows whose account equals a listed id exactly; an empty list keeps all rows.

    A left-semi join, so a repeated id never repeats a row.  The list's size is
    measured (with a bounded probe) before it is broadcast.  A list too long to
    broadcast is joined by a shuffle on (account, salt): one hot account's rows
    spread over ``salt_buckets`` tasks and every id is copied to each salt.
    """
    listed = ids.select(F.col(id_col).alias("_listed_id")).where(F.col("_listed_id").isNotNull())
    probe = listed.limit(broadcast_limit + 1).count()
    if probe == 0:
        return df
    if probe <= broadcast_limit:
        return df.join(F.broadcast(listed), F.col(account_col) == F.col("_listed_id"), "left_semi")
    salted = df.withColumn("_salt", _salt(df, salt_buckets))
    listed = listed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    cond = (F.col(account_col) == F.col("_listed_id")) & (salted["_salt"] == listed["_salt"])
    return salted.join(listed, cond, "left_semi").drop("_salt")


def flag_listed_accounts(
    df: DataFrame,
    ids: DataFrame,
    out_col: str = "listed",
    account_col: str = "account_sid",
    id_col: str = "id",
    broadcast_limit: int = BROADCAST_ID_LIMIT,
    salt_buckets: int = ID_SALT_BUCKETS,
) -> DataFrame:
    """Add a boolean: does the row's account equal a listed id exactly?

    Ids are made distinct first, so a repeated id never repeats a row.  Small
    lists are broadcast (size measured first); longer lists take a shuffle join
    on (account, salt) so that one hot account spreads over many tasks.
    """
    listed = (
        ids.select(F.col(id_col).alias("_listed_id"))
        .where(F.col("_listed_id").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    probe = listed.limit(broadcast_limit + 1).count()
    if probe == 0:
        return df.withColumn(out_col, F.lit(False))
    if probe <= broadcast_limit:
        joined = df.join(F.broadcast(listed), F.col(account_col) == F.col("_listed_id"), "left")
    else:
        salted = df.withColumn("_salt", _salt(df, salt_buckets))
        listed = listed.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        cond = (F.col(account_col) == F.col("_listed_id")) & (salted["_salt"] == listed["_salt"])
        joined = salted.join(listed, cond, "left").drop(listed["_salt"]).drop("_salt")
    return joined.withColumn(out_col, F.coalesce(F.col("_hit"), F.lit(False))).drop("_listed_id", "_hit")


def range_predicate(r: DayRange, ts: str = "date_created", load: str = "data_load_date") -> F.Column:
    loads = F.expr(f"`{load}` BETWEEN DATE '{r.first_day.isoformat()}' AND DATE '{r.last_load_day.isoformat()}'")
    return on_days(ts, r.first_day, r.last_day) & loads


def load_windows(ranges: Sequence[DayRange]) -> list[tuple[dt.date, dt.date]]:
    """First and last days of the fewest separate windows that hold every load day some range allows."""
    windows: list[tuple[dt.date, dt.date]] = []
    for first, last in sorted((r.first_day, r.last_load_day) for r in ranges if not r.is_empty):
        if windows and first <= windows[-1][1] + dt.timedelta(days=1):
            windows[-1] = (windows[-1][0], max(last, windows[-1][1]))
        else:
            windows.append((first, last))
    return windows


def keep_outer_bounds(
    df: DataFrame, ranges: Sequence[DayRange], ts: str = "date_created", load: str = "data_load_date"
) -> DataFrame:
    """Rows between the first and last event day of all ranges, loaded on a day that at least one range allows."""
    live = [r for r in ranges if not r.is_empty]
    if not live:
        return df.where(F.lit(False))
    loaded = [f"`{load}` BETWEEN DATE '{first}' AND DATE '{last}'" for first, last in load_windows(live)]
    return df.where(on_days(ts, min(r.first_day for r in live), max(r.last_day for r in live))).where(" OR ".join(loaded))


def tag_ranges(
    df: DataFrame,
    ranges: Sequence[DayRange],
    ts: str = "date_created",
    load: str = "data_load_date",
    out_col: str = "range_id",
) -> DataFrame:
    """One copy of each row per range it belongs to, tagged with the 1-based range id.

    A single scan serves every range: the outer bounds of all ranges filter at
    the scan, then each row is expanded into the ranges that hold it (a
    ``Generate`` over a literal array, no join).  Overlapping ranges copy a row;
    an inverted range gets none.
    """
    live = [(i + 1, r) for i, r in enumerate(ranges) if not r.is_empty]
    df = keep_outer_bounds(df, ranges, ts, load)
    if len(live) <= 1:
        return df.withColumn(out_col, F.lit(live[0][0] if live else None).cast("int"))
    tags = F.array(*[F.when(range_predicate(r, ts, load), F.lit(i).cast("int")) for i, r in live])
    return df.withColumn(out_col, F.explode(F.array_compact(tags)))
