import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tidemark.plans import reports


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_date_range_report_matches_sql(spark, sf, scratch):
    df = reports.report_date_range(spark, tables(sf), output=scratch + "/dr")
    n = assert_same(df, reports.PEAK_REPORT_DATE_RANGE_SQL, tables(sf))
    assert n > 0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_trailing_report_matches_sql(spark, sf, scratch):
    df = reports.report_trailing(spark, tables(sf), output=scratch + "/tr")
    n = assert_same(df, reports.PEAK_REPORT_TRAILING_SQL, tables(sf))
    assert n > 0
