import pytest

from tests.compare import assert_same, duck
from tests.conftest import tables
from tidemark.operators.queueing import queue_delays
from tidemark.plans import accounts, burstiness, reports

CASES = [
    (reports.listed_throughput_report, reports.LISTED_THROUGHPUT_REPORT_SQL),
    (reports.peak_bucket_locate, reports.PEAK_BUCKET_LOCATE_SQL),
    (reports.listed_vs_other_peaks, reports.LISTED_VS_OTHER_PEAKS_SQL),
    (burstiness.peak_rate_curve, burstiness.PEAK_RATE_CURVE_SQL),
    (burstiness.peak_to_average_ratio, burstiness.PEAK_TO_AVERAGE_RATIO_SQL),
    (burstiness.sliding_window_peak, burstiness.SLIDING_WINDOW_PEAK_SQL),
    (accounts.peak_by_account, accounts.PEAK_BY_ACCOUNT_SQL),
    (accounts.top_accounts_at_peak, accounts.TOP_ACCOUNTS_AT_PEAK_SQL),
    (accounts.burst_sessions, accounts.BURST_SESSIONS_SQL),
    (accounts.queue_backlog_under_cap, accounts.QUEUE_BACKLOG_UNDER_CAP_SQL),
]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_traffic_matches_sql(spark, sf, fn, sql):
    assert_same(fn(spark, tables(sf)), sql, tables(sf))


def test_min_rate_cap_matches_brute_force(spark):
    assert_same(accounts.min_rate_cap_search(spark, tables("sf0.001")), accounts.MIN_RATE_CAP_SEARCH_SQL, tables("sf0.001"))


def test_several_caps_give_the_delays_of_each(spark):
    rows = spark.createDataFrame(
        [(key, i * i * 40_000_000 % 2_000_000_000, 1, 3, None) for key in "ab" for i in range(60)],
        "account string, us bigint, one int, three int, none int",
    )
    together = queue_delays(rows, ["account"], ["one", "three", "none"])
    for cap in ("one", "three"):
        alone = queue_delays(rows, ["account"], cap).select("account", "us", "delay_scaled")
        assert sorted(alone.collect()) == sorted(together.select("account", "us", f"delay_{cap}").collect())
    assert together.where("delay_none is not null").isEmpty()
