import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tidemark.plans import accounts, comparisons, stored_log


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize(
    "fn,sql",
    [
        (comparisons.peak_growth, comparisons.PEAK_GROWTH_SQL),
        (comparisons.report_revisions, comparisons.REPORT_REVISIONS_SQL),
        (comparisons.provider_failover_peaks, comparisons.PROVIDER_FAILOVER_PEAKS_SQL),
        (accounts.peaks_under_account_cap, accounts.PEAKS_UNDER_ACCOUNT_CAP_SQL),
        (stored_log.report_partitioned_log, stored_log.REPORT_PARTITIONED_LOG_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_result_matches_sql(spark, sf, fn, sql):
    assert_same(fn(spark, tables(sf)), sql, tables(sf))


def test_equal_cutoffs_revise_nothing(spark):
    day = comparisons.dt.date(2026, 10, 21)
    assert comparisons.report_revisions(spark, tables("sf0.001"), day, day).isEmpty()
