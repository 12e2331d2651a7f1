"""Wall-clock event times: results do not depend on the session time zone."""

import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tidemark.plans import accounts, burstiness, reports, steps


@pytest.fixture
def pacific(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "fn,sql",
    [
        (steps.bucket_time, steps.BUCKET_TIME_SQL),
        (reports.peak_bucket_locate, reports.PEAK_BUCKET_LOCATE_SQL),
        (burstiness.sliding_window_peak, burstiness.SLIDING_WINDOW_PEAK_SQL),
        (accounts.burst_sessions, accounts.BURST_SESSIONS_SQL),
    ],
    ids=["bucket_time", "peak_bucket_locate", "sliding_window_peak", "burst_sessions"],
)
def test_results_ignore_session_zone(pacific, fn, sql):
    assert_same(fn(pacific, tables("odd")), sql, tables("odd"))
