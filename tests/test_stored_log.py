"""Jobs on a stored log, run again and after a stop. All messages are made up for the tests."""

import datetime as dt

import pytest

from tests.conftest import tables
from tests.test_reruns import event, loaded, write_log
from tidemark.operators.selection import keep_outer_bounds
from tidemark.plans import stored_log
from tidemark.plans.pipeline import peak_report
from tidemark.plans.storage import overwrite_report_days
from tidemark.sources.tables import read_message_log
from tidemark.spec import DATERANGE, ReportSpec

SPAN = ("2026-10-01", "2026-10-31")
SPEC = ReportSpec.build(DATERANGE, [3], [SPAN])


def bag(frame):
    return sorted(map(repr, frame.collect()))


def test_only_allowed_load_days_are_read(spark, scratch):
    everyone = spark.createDataFrame([], "id string")
    found = stored_log.report_partitioned_log(
        spark, tables("sf0.001"), [("2026-10-01", "2026-10-02"), ("2026-11-20", "2026-11-21")], log_path=scratch + "/log"
    )
    plan = spark._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    filters = [line for line in plan.splitlines() if line.startswith("PartitionFilters: [")]
    assert any(all(day in line for day in ("2026-10-01", "2026-10-05", "2026-11-20", "2026-11-24")) for line in filters)
    ranges = ReportSpec.build(DATERANGE, [3], [("2026-10-01", "2026-10-02"), ("2026-11-20", "2026-11-21")]).ranges
    read = keep_outer_bounds(stored_log.read_stored_log(spark, scratch + "/log"), ranges)
    days = {row[0] for row in read.select("data_load_date").distinct().collect()}
    assert days and all(day <= dt.date(2026, 10, 5) or day >= dt.date(2026, 11, 20) for day in days)
    assert peak_report(read, ranges, [3], everyone).count() == peak_report(
        stored_log.read_stored_log(spark, scratch + "/log"), ranges, [3], everyone
    ).count()


def test_storing_again_replaces_the_log(spark, scratch):
    first = write_log(spark, scratch + "/a", [("SM1", event(5), loaded(5)), ("SM2", event(5), None)])
    second = write_log(spark, scratch + "/b", [("SM3", event(6), loaded(6))])
    for folder, rows in ((first, 2), (first, 2), (second, 1)):
        messages = read_message_log(spark, f"{folder}/message_log.parquet")
        assert stored_log.store_log(messages, scratch + "/log").count() == rows


def test_deletion_completes_after_a_stop(spark, scratch, monkeypatch):
    folder = write_log(spark, scratch + "/raw", [(f"SM{day}", event(day), loaded(day)) for day in (5, 5, 6, 7)])
    messages = read_message_log(spark, f"{folder}/message_log.parquet")
    # Account AC1 sent everything; AC2 takes over day 7 and one message without a load day belongs to AC1.
    messages = messages.selectExpr(
        *[c for c in messages.columns if c not in ("account_sid", "data_load_date")],
        "if(message_sid = 'SM7', 'AC2', account_sid) AS account_sid",
        "if(message_sid = 'SM6', NULL, data_load_date) AS data_load_date",
    ).select(*messages.columns)
    log, report = scratch + "/log", scratch + "/report"
    stored = stored_log.store_log(messages, log)
    overwrite_report_days(spark, peak_report(stored, SPEC.ranges, SPEC.widths), report)
    before = bag(stored)

    def delete(ids):
        return stored_log.delete_accounts(spark, log, report, spark.createDataFrame(ids, "id string"), SPAN, [3])

    delete([])
    delete([("ac1",), ("AC1 ",)])
    assert bag(stored_log.read_stored_log(spark, log)) == before

    with monkeypatch.context() as patched:
        patched.setattr(stored_log, "_replace_load_days", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            delete([("AC1",), ("AC1",)])
    for _ in range(2):
        found = delete([("AC1",)])
        left = stored_log.read_stored_log(spark, log)
        assert [row["message_sid"] for row in left.collect()] == ["SM7"]
        assert bag(found) == bag(peak_report(left, SPEC.ranges, SPEC.widths))
