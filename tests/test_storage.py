import datetime as dt
import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import tables
from tidemark.plans import storage
from tidemark.plans.reports import DEFAULT_WIDTHS
from tidemark.spec import trailing_ranges

SF = "sf0.01"


def test_sink_csv_overwrites_and_reads_back(spark, scratch):
    out = scratch + "/csv"
    storage.sink_csv(spark, tables(SF), output=out).count()
    df = storage.sink_csv(spark, tables(SF), output=out)
    assert_same(df, storage.SINK_CSV_SQL, tables(SF))
    one = storage.sink_csv(spark, tables("sf0.001"), output=scratch + "/one", single_file=True)
    assert one.count() > 0
    assert len([f for f in os.listdir(scratch + "/one") if f.startswith("part-")]) == 1
    header = open([os.path.join(scratch, "one", f) for f in os.listdir(scratch + "/one") if f.startswith("part-")][0]).readline()
    assert header.strip() == ",".join(df.columns)


def test_table_replace_twice_keeps_one_copy(spark):
    storage.sink_table_replace(spark, tables(SF), table="replaced_report")
    df = storage.sink_table_replace(spark, tables(SF), table="replaced_report")
    assert_same(df, storage.SINK_TABLE_REPLACE_SQL, tables(SF))


def test_string_table_parses_back(spark):
    text = storage.report_to_string_table(spark, tables(SF), table="text_report")
    assert all(f.dataType.simpleString() == "string" for f in text.schema.fields)
    names, expected = duck(storage.SINK_CSV_SQL, tables(SF))
    got = text.collect()
    assert len(got) == len(expected)

    def parse(row):
        out = []
        for v, name in zip(row, names):
            if v is None:
                out.append(None)
            elif name in ("provider", "m_window"):
                out.append(int(v))
            elif name.startswith("peak") or name.startswith("messaging"):
                out.append(round(float(v), 9))
            elif name == "date":
                out.append(dt.date.fromisoformat(v))
            else:
                out.append(v)
        return tuple(out)

    norm = sorted((tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in expected), key=repr)
    assert sorted((parse(r) for r in got), key=repr) == norm


def test_ingest_quarantines_and_replaces_load_days(spark, scratch):
    table, bad = scratch + "/log", scratch + "/bad"
    df = storage.ingest_message_log(spark, tables("odd"), table=table, quarantine=bad)
    assert_same(df, storage.INGEST_MESSAGE_LOG_SQL, tables("odd"))
    accepted = df.count()
    again = storage.ingest_message_log(spark, tables("odd"), table=table, quarantine=bad)
    assert_same(again, storage.INGEST_MESSAGE_LOG_SQL, tables("odd"))
    total = duck("SELECT COUNT(*) FROM message_log", tables("odd"))[1][0][0]
    # The rerun replaced both the load-day partitions and its quarantined rows.
    assert accepted + spark.read.parquet(bad).count() == total
    assert set(r.reason for r in spark.read.parquet(bad).select("reason").distinct().collect()) <= {
        "no event time",
        "no load day",
    }


def test_ingest_that_stops_before_its_end_leaves_the_old_log(spark, scratch, monkeypatch):
    from tidemark.sinks import day_store

    def run():
        return storage.ingest_message_log(spark, tables("odd"), table=scratch + "/log", quarantine=scratch + "/bad")

    def stop(*_):
        raise OSError("stopped")

    accepted = run().count()
    with monkeypatch.context() as patched:
        patched.setattr(day_store, "publish", stop)
        with pytest.raises(OSError, match="stopped"):
            run()
    assert storage.read_stored_log(spark, scratch + "/log").count() == accepted
    assert_same(run(), storage.INGEST_MESSAGE_LOG_SQL, tables("odd"))


def test_restart_after_stop_runs_each_range_once(spark, scratch):
    out = scratch + "/resumable"
    ranges = trailing_ranges(dt.date(2026, 11, 28), [(34, 4), (34, 23), (23, 34)])

    class Stop(Exception):
        pass

    def stop_after_first(i):
        if i == 1:
            raise Stop()

    with pytest.raises(Stop):
        storage.run_ranges_resumable(spark, tables(SF), ranges, DEFAULT_WIDTHS, out, after_range=stop_after_first)
    assert sorted(n for n in os.listdir(out + "/_done") if not n.startswith(".")) == ["1"]
    seen = []
    df = storage.run_ranges_resumable(spark, tables(SF), ranges, DEFAULT_WIDTHS, out, after_range=seen.append)
    assert seen == [2, 3]
    assert_same(df, storage.REPORT_RESTART_AFTER_STOP_SQL, tables(SF))


def test_incremental_equals_full_recompute(spark, scratch):
    out = scratch + "/incremental"
    early = storage.incremental_report_by_load_date(spark, tables(SF), dt.date(2026, 10, 10), output=out)
    early_sql = storage._report_sql("2026-09-01", "2026-11-30", "2026-10-10")
    assert_same(early, early_sql, tables(SF))
    full = storage.incremental_report_by_load_date(spark, tables(SF), output=out)
    assert_same(full, storage.INCREMENTAL_REPORT_BY_LOAD_DATE_SQL, tables(SF))
    again = storage.incremental_report_by_load_date(spark, tables(SF), output=out)
    assert_same(again, storage.INCREMENTAL_REPORT_BY_LOAD_DATE_SQL, tables(SF))


def test_report_over_ingested_log_prunes_load_days(spark, scratch):
    from tidemark.plans.pipeline import peak_report
    from tidemark.sources.tables import read_allowlist
    from tidemark.spec import date_range

    table = scratch + "/by_load_day"
    storage.ingest_message_log(spark, tables(SF), table=table, quarantine=scratch + "/q").count()
    log = storage.read_stored_log(spark, table)
    ids = read_allowlist(spark, os.path.join(tables(SF), "account_allowlist.parquet"))
    df = peak_report(log, [date_range("2026-10-05", "2026-10-20")], DEFAULT_WIDTHS, ids)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line and "by_load_day" in line]
    assert len(scan) == 1
    pruned = scan[0].split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    # Spark shortens long scan descriptions, so only the start of the bounds is checked.
    assert ">= 2026-10-05" in pruned and "<=" in pruned
    assert_same(df, storage.SINK_CSV_SQL, tables(SF))


def _report(spark, first, last):
    from tidemark.plans.reports import run_report
    from tidemark.spec import ReportSpec

    return run_report(spark, tables("sf0.001"), ReportSpec.build("DATERANGE", DEFAULT_WIDTHS, [(first, last)]))


def _rows(df):
    from tests.compare import as_bag

    return as_bag([tuple(r) for r in df.collect()])


def test_merge_and_backfill_are_idempotent(spark, scratch):
    path = scratch + "/by_day"
    storage.overwrite_report_days(spark, _report(spark, "2026-10-05", "2026-10-20"), path)
    storage.merge_report(spark, _report(spark, "2026-10-15", "2026-10-25"), path)
    once = _rows(storage.read_report_table(spark, path))
    storage.merge_report(spark, _report(spark, "2026-10-15", "2026-10-25"), path)
    assert _rows(storage.read_report_table(spark, path)) == once

    other = scratch + "/backfill"
    storage.overwrite_report_days(spark, _report(spark, "2026-10-05", "2026-10-20"), other)
    storage.overwrite_report_days(spark, _report(spark, "2026-10-15", "2026-10-25"), other)
    first = _rows(storage.read_report_table(spark, other))
    storage.overwrite_report_days(spark, _report(spark, "2026-10-15", "2026-10-25"), other)
    assert _rows(storage.read_report_table(spark, other)) == first
    days = {k[4] for k in first}
    assert min(days).isoformat() >= "2026-10-05" and max(days).isoformat() <= "2026-10-25"
