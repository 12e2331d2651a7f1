import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tidemark.plans import steps

CASES = [
    (steps.scan_messages, steps.SCAN_MESSAGES_SQL),
    (steps.classify_channel, steps.CLASSIFY_CHANNEL_SQL),
    (steps.classify_sender, steps.CLASSIFY_SENDER_SQL),
    (steps.classify_direction, steps.CLASSIFY_DIRECTION_SQL),
    (steps.decode_flags, steps.DECODE_FLAGS_SQL),
    (steps.bucket_time, steps.BUCKET_TIME_SQL),
    (steps.project_strings, steps.PROJECT_STRINGS_SQL),
    (steps.filter_date_range, steps.FILTER_DATE_RANGE_SQL),
    (steps.filter_load_range, steps.FILTER_LOAD_RANGE_SQL),
    (steps.filter_trailing, steps.FILTER_TRAILING_SQL),
    (steps.filter_load_trailing, steps.FILTER_LOAD_TRAILING_SQL),
    (steps.filter_country, steps.FILTER_COUNTRY_SQL),
    (steps.join_allowlist, steps.JOIN_ALLOWLIST_SQL),
    (steps.join_widths, steps.JOIN_WIDTHS_SQL),
    (steps.join_ranges, steps.JOIN_RANGES_SQL),
    (steps.agg_bucket_totals, steps.AGG_BUCKET_TOTALS_SQL),
    (steps.agg_service_totals, steps.AGG_SERVICE_TOTALS_SQL),
    (steps.agg_listed_segments, steps.AGG_LISTED_SEGMENTS_SQL),
    (steps.project_rates, steps.PROJECT_RATES_SQL),
    (steps.agg_daily_peak, steps.AGG_DAILY_PEAK_SQL),
    (steps.union_levels, steps.UNION_LEVELS_SQL),
    (steps.rollup_channel, steps.ROLLUP_CHANNEL_SQL),
    (steps.rollup_sender, steps.ROLLUP_SENDER_SQL),
    (steps.rollup_channel_sender, steps.ROLLUP_CHANNEL_SENDER_SQL),
    (steps.rollup_channel_provider, steps.ROLLUP_CHANNEL_PROVIDER_SQL),
    (steps.rollup_sender_provider, steps.ROLLUP_SENDER_PROVIDER_SQL),
    (steps.rollup_provider, steps.ROLLUP_PROVIDER_SQL),
    (steps.rollup_total, steps.ROLLUP_TOTAL_SQL),
]


@pytest.mark.parametrize("sf", ["odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_step_matches_sql(spark, sf, fn, sql):
    assert_same(fn(spark, tables(sf)), sql, tables(sf))
