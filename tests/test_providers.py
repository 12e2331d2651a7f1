"""Provider jobs against SQL and brute force. The traffic built here is made up."""

import datetime as dt
import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import tables
from tidemark.plans import providers


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silences_equal_the_sql(spark, folder):
    assert_same(providers.provider_silences(spark, tables(folder)), providers.PROVIDER_SILENCES_SQL, tables(folder))


def highest(traffic, moves=()):
    loads = Counter()
    for account, provider, minute, n in traffic:
        for who, source, target in moves:
            provider = target if (account, provider) == (who, source) else provider
        loads[provider, minute] += n
    return max(loads.values())


def test_load_plan_is_never_worse_and_near_the_best(spark):
    draw = random.Random(3)
    for _ in range(3):
        traffic = {
            (f"AC{draw.randint(0, 5)}", draw.choice([0, 0, 0, 4, 9]), dt.datetime(2026, 10, 1, 0, draw.randint(0, 3))): draw.randint(1, 30)
            for _ in range(24)
        }
        rows = [(*key, n) for key, n in traffic.items()]
        schema = "account_sid string, provider bigint, minute timestamp_ntz, n bigint"
        frame = spark.createDataFrame(rows, schema).withColumn("part", F.lit(0))
        plan = [tuple(row) for row in providers.load_plan(frame).collect()]
        before, after = highest(rows), highest(rows, [(move[1], *move[3:5]) for move in plan])
        assert after <= before and (not plan or (plan[0][6], plan[-1][7]) == (before, after))
        assert all(move[7] <= move[6] for move in plan)
        flows = sorted({row[:2] for row in rows})
        best = before
        for targets in itertools.product([0, 4, 9], repeat=min(len(flows), 9)):
            moved = dict(zip(flows, targets))
            loads = Counter()
            for account, provider, minute, n in rows:
                loads[moved.get((account, provider), provider), minute] += n
            best = min(best, max(loads.values()))
        assert after <= 1.35 * best
    assert providers.load_plan(frame.limit(0)).collect() == []


def test_load_plan_of_the_log_lowers_the_peak(spark):
    plan = providers.provider_load_plan(spark, tables("sf0.01")).orderBy("step").collect()
    assert plan[-1]["highest_peak_after"] < plan[0]["highest_peak_before"]
