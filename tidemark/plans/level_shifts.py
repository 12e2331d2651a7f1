"""Days on which an account's sending volume changed for good: segmentation by dynamic programming.

Spark counts each account's messages per day; what travels to a task is one short series per account. There the
cheapest split of all series of a batch is found at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.labels import is_outbound
from tidemark.functions.timeparts import day_lit, event_day
from tidemark.operators.selection import keep_event_days
from tidemark.sources.tables import read_message_log, table_path

FIRST_DAY, LAST_DAY = dt.date(2026, 9, 1), dt.date(2026, 11, 30)
LEAST_DAYS = 14
PENALTY = 3.0
_EQUAL = 1e-9


def cheapest_runs(series: np.ndarray, least_days: int = LEAST_DAYS, penalty: float = PENALTY) -> np.ndarray:
    """For each row of daily values, the start of the run after the one that starts on a day, or the number of days.

    A split costs the squared distances to the means of its runs plus ``penalty`` per run. Among equally cheap splits
    the one with fewer runs holds, then the one whose runs start earlier. Column 0 gives the second run's start, and
    so on; a series too short for two runs is one run.
    """
    rows, days = series.shape
    sums = np.concatenate((np.zeros((rows, 1)), np.cumsum(series, axis=1)), axis=1)
    squares = np.concatenate((np.zeros((rows, 1)), np.cumsum(series**2, axis=1)), axis=1)
    cost, runs = np.full((rows, days + 1), np.inf), np.zeros((rows, days + 1), np.int64)
    following = np.full((rows, days + 1), days)
    cost[:, days] = 0
    for start in [*range(days - least_days, 0, -1), 0]:
        for end in [days] if start + least_days > days else [*range(start + least_days, days - least_days + 1), days]:
            total = sums[:, end] - sums[:, start]
            spread = squares[:, end] - squares[:, start] - total**2 / (end - start)
            found, count = spread + penalty + cost[:, end], runs[:, end] + 1
            equal = np.abs(found - cost[:, start]) <= _EQUAL
            earlier = (count < runs[:, start]) | ((count == runs[:, start]) & (end < following[:, start]))
            better = np.where(equal, earlier, found < cost[:, start])
            cost[better, start], runs[better, start], following[better, start] = found[better], count[better], end
    return following


def level_shifts(daily: DataFrame, days: int, least_days: int = LEAST_DAYS, penalty: float = PENALTY) -> DataFrame:
    """Where the level of each account's daily counts changes: ``account_sid``, ``day`` and the means around it.

    ``daily`` has ``account_sid``, ``day`` (from 0) and ``messages``; missing days count 0. Levels are compared by the
    logarithm of one plus the count.
    """
    counts = F.map_from_entries(F.collect_list(F.struct("day", "messages")))
    series = daily.groupBy("account_sid").agg(counts.alias("counts"))
    filled = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda day: F.coalesce(F.col("counts")[day], F.lit(0)))

    def shifts(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            counts = batch.column("series").flatten().to_numpy().reshape(-1, days)
            following = cheapest_runs(np.log1p(counts), least_days, penalty)
            found = []
            for account, own, after in zip(batch.column("account_sid").to_pylist(), counts, following, strict=True):
                start, shift = 0, after[0]
                while shift < days:
                    end = after[shift]
                    found.append((account, shift, own[start:shift].mean(), own[shift:end].mean()))
                    start, shift = shift, end
            if found:
                kinds = (pa.string(), pa.int32(), pa.float64(), pa.float64())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["account_sid", "day", "before_per_day", "after_per_day"])

    schema = "account_sid string, day int, before_per_day double, after_per_day double"
    return series.select("account_sid", filled.alias("series")).mapInArrow(shifts, schema)


def traffic_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts' outbound volume from September to November 2026: each lasting change, with the volume around it."""
    messages = read_message_log(spark, table_path(tables_dir, "message_log"))
    sent = keep_event_days(messages.where(is_outbound()), FIRST_DAY, LAST_DAY)
    day = F.date_diff(event_day(), day_lit(FIRST_DAY))
    daily = sent.groupBy("account_sid", day.alias("day")).agg(F.count("*").alias("messages"))
    found = level_shifts(daily, (LAST_DAY - FIRST_DAY).days + 1)
    date = F.date_add(day_lit(FIRST_DAY), F.col("day")).alias("date")
    return found.select("account_sid", date, "before_per_day", "after_per_day")
