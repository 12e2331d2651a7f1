"""Second runs over stored results: late, corrected and out-of-order data. All messages are made up for the tests."""

import datetime as dt

import pytest
from tidemark.plans import storage
from tidemark.schema import MESSAGE_LOG_SCHEMA
from tidemark.spec import DATERANGE, ReportSpec, SpecError, trailing_range


def write_log(spark, folder, rows):
    """A message log from (id, event time, load day)."""
    full = [
        (sid, event, load, "+15550100", 0, "LC", "STD", 7, 1, None, "US", "AC1")
        for sid, event, load in rows
    ]
    names = [f.name for f in MESSAGE_LOG_SCHEMA.fields]
    order = "message_sid date_created data_load_date called flags from_type from_category provider_id num_segments "
    order = (order + "messaging_app_sid to_cc account_sid").split()
    records = [tuple(dict(zip(order, row))[name] for name in names) for row in full]
    spark.createDataFrame(records, MESSAGE_LOG_SCHEMA).write.mode("overwrite").parquet(f"{folder}/message_log.parquet")
    return folder


def event(day):
    return dt.datetime(2026, 10, day, 12)


def loaded(day):
    return dt.date(2026, 10, day)


@pytest.fixture
def allow_all(spark, scratch):
    spark.createDataFrame([], "id string").write.parquet(f"{scratch}/everyone.parquet")
    return f"{scratch}/everyone.parquet"


def test_load_days_out_of_order_equal_a_full_recompute(spark, scratch, allow_all):
    rows = [("SM1", event(5), loaded(5)), ("SM2", event(5), loaded(7)), ("SM3", event(5), loaded(6))]

    def run(folder, output):
        span = ("2026-10-01", "2026-10-31")
        found = storage.incremental_report(spark, folder, output, *span, widths=[3], allowlist_path=allow_all)
        return sorted(map(repr, found.collect()))

    run(write_log(spark, scratch + "/first", rows[:2]), scratch + "/kept")
    late = write_log(spark, scratch + "/late", rows)
    assert run(late, scratch + "/kept") == run(late, scratch + "/fresh")


def test_covered_day_without_new_rows_ends_up_empty(spark, scratch, allow_all):
    spec = ReportSpec.build(DATERANGE, [3], [("2026-10-01", "2026-10-31")])

    def report(days):
        folder = write_log(spark, f"{scratch}/log{len(days)}", [(f"SM{day}", event(day), loaded(day)) for day in days])
        messages, allowlist = storage.load_inputs(spark, folder, allow_all)
        return storage.peak_report(messages, spec.ranges, spec.widths, allowlist)

    path = scratch + "/report"
    storage.overwrite_report_days(spark, report([14, 15, 16]), path)
    storage.overwrite_report_days(spark, report([16]), path, covered=[loaded(15), loaded(16)])
    days = {row["date"] for row in storage.read_report_table(spark, path).select("date").distinct().collect()}
    assert days == {loaded(14), loaded(16)}


def test_corrected_source_leaves_no_old_quarantined_rows(spark, scratch):
    table, quarantine = scratch + "/table", scratch + "/quarantine"
    folder = write_log(spark, scratch + "/log", [("SM1", event(5), loaded(5)), ("SM2", None, loaded(5))])
    source = f"{folder}/message_log.parquet"
    assert storage.ingest_log(spark, source, table, quarantine).count() == 1
    assert spark.read.parquet(quarantine).count() == 1
    write_log(spark, folder, [("SM1", event(5), loaded(5)), ("SM2", event(5), loaded(5))])
    assert storage.ingest_log(spark, source, table, quarantine).count() == 2
    assert spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(quarantine).count() == 0


def test_resumable_run_refuses_other_parameters(spark, scratch, allow_all):
    folder = write_log(spark, scratch + "/log", [("SM1", event(5), loaded(5))])
    ranges = ReportSpec.build(DATERANGE, [3], [("2026-10-01", "2026-10-31")]).ranges
    storage.run_ranges_resumable(spark, folder, ranges, [3], scratch + "/out", allow_all)
    with pytest.raises(ValueError, match="other tables, ranges or widths"):
        storage.run_ranges_resumable(spark, folder, ranges, [5], scratch + "/out", allow_all)


def test_offset_with_a_line_end_is_no_number():
    with pytest.raises(SpecError):
        trailing_range(loaded(20), "34\n", "4")
