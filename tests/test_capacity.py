import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tidemark.plans import capacity


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "fn,sql",
    [
        (capacity.hourly_peak_profile, capacity.HOURLY_PEAK_PROFILE_SQL),
        (capacity.provider_peak_share, capacity.PROVIDER_PEAK_SHARE_SQL),
    ],
    ids=["hourly_peak_profile", "provider_peak_share"],
)
def test_capacity_matches_sql(spark, sf, fn, sql):
    assert_same(fn(spark, tables(sf)), sql, tables(sf))


def test_shares_add_up(spark):
    from pyspark.sql import functions as F

    df = capacity.provider_peak_share(spark, tables("sf0.01"))
    sums = df.groupBy("date", "channel_name").agg(
        F.sum("share").alias("s"), F.sum("messages").alias("m"), F.first("minute_messages").alias("n")
    )
    for r in sums.collect():
        assert abs(r.s - 1.0) < 1e-9 and r.m == r.n
