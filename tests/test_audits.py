import pytest

from tests.compare import assert_same
from tests.conftest import tables
from tidemark.plans import audits

CASES = [
    (audits.daily_message_totals, audits.DAILY_MESSAGE_TOTALS_SQL),
    (audits.late_arrival_profile, audits.LATE_ARRIVAL_PROFILE_SQL),
    (audits.load_filter_audit, audits.LOAD_FILTER_AUDIT_SQL),
    (audits.duplicate_message_audit, audits.DUPLICATE_MESSAGE_AUDIT_SQL),
    (audits.dedupe_messages, audits.DEDUPE_MESSAGES_SQL),
    (audits.quarantine_invalid_messages, audits.QUARANTINE_INVALID_MESSAGES_SQL),
    (audits.country_volume, audits.COUNTRY_VOLUME_SQL),
    (audits.allowlist_unmatched_ids, audits.ALLOWLIST_UNMATCHED_IDS_SQL),
]


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_audit_matches_sql(spark, sf, fn, sql):
    assert_same(fn(spark, tables(sf)), sql, tables(sf))


def test_dedupe_prefers_earliest_load_and_null_last(spark):
    import datetime as dt

    from tidemark.plans.audits import first_loaded_copies
    from tidemark.schema import MESSAGE_LOG_SCHEMA

    def row(sid, load, seg):
        return (sid, dt.datetime(2026, 10, 1, 1), load, "+1", 0, "LC", "STD", 1, seg, None, "US", "AC1")

    df = spark.createDataFrame(
        [
            row("SM1", None, 1),
            row("SM1", dt.date(2026, 10, 3), 2),
            row("SM1", dt.date(2026, 10, 2), 3),
            row("SM2", None, 4),
            row("sm2", dt.date(2026, 10, 1), 5),
        ],
        MESSAGE_LOG_SCHEMA,
    )
    got = {r.message_sid: r.num_segments for r in first_loaded_copies(df).collect()}
    assert got == {"SM1": 3, "SM2": 4, "sm2": 5}


def test_duplicates_are_compared_in_one_shuffle(spark, scratch):
    import datetime as dt

    from tidemark.schema import MESSAGE_LOG_SCHEMA

    def row(sid, load, seg, app=None, to="US"):
        load = load and dt.date(2026, 10, load)
        return (sid, dt.datetime(2026, 10, 1, 1), load, "+1", 0, "LC", "STD", 1, seg, app, to, "AC1")

    # Made-up messages: equal copies, with NULLs too; copies that differ in one column, or only by a NULL.
    rows = [row("SM1", 1, None), row("SM1", 1, None), row("SM2", 1, 2), row("SM2", 3, 2), row("SM2", 3, 2)]
    rows += [row("SM3", None, 1), row("SM3", None, 1), row("SM4", None, 1), row("SM4", 1, 1), row("SM5", 1, 1)]
    rows += [row("SM6", 1, 1, None), row("SM6", 1, 1, "MG1"), row("sm1", 1, 1), row("SM7", 1, 1, to="US"), row("SM7", 1, 1, to="us")]
    spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA).write.parquet(scratch + "/message_log.parquet")
    found = audits.duplicate_message_audit(spark, scratch)
    assert sorted(tuple(one) for one in found.collect()) == [
        ("SM1", 2, 1, True),
        ("SM2", 3, 2, False),
        ("SM3", 2, 0, True),
        ("SM4", 2, 1, False),
        ("SM6", 2, 1, False),
        ("SM7", 2, 1, False),
    ]
    plan = audits.duplicate_message_audit(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_unmatched_ids_long_list_path(spark):
    sf = tables("odd")
    got = audits.allowlist_unmatched_ids(spark, sf, broadcast_limit=0)
    assert_same(got, audits.ALLOWLIST_UNMATCHED_IDS_SQL, sf)
