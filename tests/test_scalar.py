import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tidemark.plans import reports, scalar

CASES = [
    (scalar.address_prefix, scalar.ADDRESS_PREFIX_SQL),
    (scalar.flag_bit_values, scalar.FLAG_BIT_VALUES_SQL),
    (scalar.null_and_membership_rules, scalar.NULL_AND_MEMBERSHIP_RULES_SQL),
    (scalar.event_days, scalar.EVENT_DAYS_SQL),
    (scalar.time_of_day_parts, scalar.TIME_OF_DAY_PARTS_SQL),
    (scalar.whole_second_starts, scalar.WHOLE_SECOND_STARTS_SQL),
    (scalar.load_day_offsets, scalar.LOAD_DAY_OFFSETS_SQL),
    (scalar.bucket_arithmetic, scalar.BUCKET_ARITHMETIC_SQL),
    (reports.project_report, reports.PROJECT_REPORT_SQL),
    (reports.union_ranges, reports.UNION_RANGES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_scalar_rules_match_sql(spark, fn, sql):
    assert_same(fn(spark, tables("odd")), sql, tables("odd"))
