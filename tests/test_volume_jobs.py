"""Jobs on how volume arrives, shifts and hangs together. Series and messages built here are made up."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tests.conftest import tables
from tidemark.plans import campaigns, change_drivers, distinct_accounts, level_shifts, nowcasting
from tidemark.sources.tables import read_message_log

SF = "sf0.01"


@pytest.mark.parametrize("folder", [SF, "odd"])
def test_nowcast_equals_the_sql(spark, folder):
    assert_same(nowcasting.late_load_nowcast(spark, tables(folder)), nowcasting.LATE_LOAD_NOWCAST_SQL, tables(folder))


def test_nowcast_is_near_the_counts_that_later_loads_bring(spark):
    found = nowcasting.late_load_nowcast(spark, tables("sf0.1")).where(F.col("date") < "2026-11-20")
    log = read_message_log(spark, tables("sf0.1") + "/message_log.parquet").where("data_load_date is not null")
    final = log.groupBy(F.to_date("date_created").alias("date")).count()
    rows = found.join(final, "date").collect()
    missed = sum(abs(row["count"] - row["loaded"]) for row in rows)
    assert len(rows) == 39 and sum(abs(row["count"] - row["expected"]) for row in rows) < missed / 4


def every_split(days, least):
    """Starts of all runs but the first, for every split into runs of enough days."""
    for count in range(days // least + 1):
        for starts in itertools.combinations(range(1, days), count):
            edges = [0, *starts, days]
            if all(end - start >= least for start, end in itertools.pairwise(edges)):
                yield starts


def test_level_shifts_equal_trying_every_split():
    draw = random.Random(8)
    series = [[draw.choice([0, 1, 5]) for _ in range(13)] for _ in range(60)]
    series += [[0] * 13, [1] * 6 + [9] * 7, [3, 3, 3, 0, 0, 0, 3, 3, 3, 0, 0, 0, 0]]
    values = np.log1p(np.array(series))

    def cost(row, starts):
        runs = np.split(row, starts)
        return round(sum(((run - run.mean()) ** 2).sum() for run in runs) + 0.5 * len(runs), 9)

    splits = list(every_split(13, 3))
    for row, following in zip(values, level_shifts.cheapest_runs(values, 3, 0.5), strict=True):
        found, start = [], following[0]
        while start < 13:
            found.append(start)
            start = following[start]
        assert tuple(found) == min(splits, key=lambda starts: (cost(row, starts), len(starts), starts))


def test_level_shifts_of_accounts(spark):
    steps = {"AC1": [(0, 20, 10), (20, 91, 100)], "AC2": [(0, 91, 7)], "AC3": [(70, 91, 50)]}
    rows = [(name, day, n) for name, runs in steps.items() for first, end, n in runs for day in range(first, end)]
    daily = spark.createDataFrame(rows, "account_sid string, day int, messages bigint")
    found = {tuple(row) for row in level_shifts.level_shifts(daily, 91).collect()}
    assert found == {("AC1", 20, 10.0, 100.0), ("AC3", 70, 0.0, 50.0)}
    assert level_shifts.traffic_level_shifts(spark, tables(SF)).where("before_per_day = after_per_day").isEmpty()


def test_senders_of_any_period_are_near_the_exact_count(spark, monkeypatch):
    sql = """SELECT DISTINCT CAST(date_created AS DATE) AS day, account_sid FROM message_log
             WHERE (flags & 1) = 0 AND CAST(date_created AS DATE) BETWEEN DATE '2026-09-01' AND DATE '2026-11-30'"""
    by_day = {}
    for day, account in duck(sql, tables(SF))[1]:
        by_day.setdefault(day, set()).add(account)

    def worst(found):
        exact, first = {}, dt.date(2026, 9, 1)
        for start in range(91):
            seen = set()
            for end in range(start, 91):
                seen |= by_day.get(first + dt.timedelta(end), set())
                exact[first + dt.timedelta(start), first + dt.timedelta(end)] = len(seen)
        estimates = {(row["first_day"], row["last_day"]): row["accounts"] for row in found.collect()}
        assert estimates.keys() == exact.keys() and len(exact) == 4186
        return max(abs(estimates[span] - count) / max(count, 1) for span, count in exact.items())

    assert worst(distinct_accounts.distinct_accounts_any_period(spark, tables(SF))) == 0
    # Smaller sketches than the accounts of a day make estimates of the same data.
    monkeypatch.setattr(distinct_accounts, "SKETCH_BITS", 8)
    assert 0 < worst(distinct_accounts.distinct_accounts_any_period(spark, tables(SF))) < 0.25


def test_campaign_groups_equal_the_sql(spark):
    assert_same(campaigns.accounts_bursting_together(spark, tables(SF)), campaigns.ACCOUNTS_BURSTING_TOGETHER_SQL, tables(SF))


def test_campaign_groups_find_planted_ones(spark):
    hours = {"a": range(0, 8), "b": range(8, 16), "alone": [99]}
    rows = [(f"{name}{n}", hour) for name, own in hours.items() for n in range(1 if name == "alone" else 5) for hour in own]
    rows += [(f"{name}{n}", 50) for name in "ab" for n in range(5)]
    found = campaigns.groups_by_label(spark.createDataFrame(rows, "account_sid string, bucket int")).collect()
    groups = {row["account_sid"]: (row["group_id"], row["group_accounts"]) for row in found}
    assert groups == {f"{name}{n}": (f"{name}0", 5) for name in "ab" for n in range(5)} | {"alone0": ("alone0", 1)}


GROUPS = "channel_name string, phone_number_type string, provider bigint, account_sid string, first_messages bigint, second_messages bigint"


def test_drivers_of_a_change_find_the_planted_cause(spark):
    rows = [("SMS", "Long Code", provider, f"AC{n}", 10, 10) for provider in (1, 2) for n in range(20)]
    # One account's campaign, and a provider without an id whose accounts all send a little more.
    rows += [("MMS", "Toll Free", 1, "AC5", 2, 302)] + [("SMS", "Short Code", None, f"AC{n}", 1, 5) for n in range(20)]
    found = [tuple(row) for row in change_drivers.change_drivers(spark.createDataFrame(rows, GROUPS)).collect()]
    assert found == [
        (1, "MMS", "Toll Free", 1, "AC5", 2, 302, 300),
        (2, "SMS", "Short Code", None, "ALL", 20, 100, 80),
        (3, "ALL", "ALL", -99, "ALL", 400, 400, 0),
    ]
    fallen = [(*row[:4], row[5], row[4]) for row in rows]
    mirrored = [tuple(row) for row in change_drivers.change_drivers(spark.createDataFrame(fallen, GROUPS)).collect()]
    assert [row[-1] for row in mirrored] == [-300, -80, 0]
    assert change_drivers.change_drivers(spark.createDataFrame([], GROUPS)).first()["change"] == 0


def test_drivers_add_up_to_the_change_of_the_peaks(spark):
    sql = """SELECT CAST(date_created AS DATE), MAX(n) FROM (
               SELECT date_trunc('minute', date_created) AS date_created, COUNT(*) AS n FROM message_log
               WHERE (flags & 1) = 0 GROUP BY ALL) t
             WHERE CAST(date_created AS DATE) IN (DATE '2026-10-08', DATE '2026-10-15') GROUP BY ALL"""
    peaks = dict(duck(sql, tables(SF))[1])
    rows = change_drivers.peak_change_drivers(spark, tables(SF)).collect()
    assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 6
    first, second = (peaks[day] for day in change_drivers.COMPARED_DAYS)
    assert sum(row["first_messages"] for row in rows) == first and sum(row["second_messages"] for row in rows) == second
