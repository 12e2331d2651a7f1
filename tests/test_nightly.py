"""The nightly job on load days in any order. All messages are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import tables
from tests.test_reruns import event, loaded, write_log
from tidemark.operators.subtotals import subtotal_levels
from tidemark.plans import nightly
from tidemark.plans.audits import first_loaded_copies, split_invalid
from tidemark.plans.pipeline import peak_report
from tidemark.plans.storage import read_report_table
from tidemark.sinks import day_store
from tidemark.sinks.day_store import latest
from tidemark.sources.tables import read_message_log
from tidemark.spec import date_range

COVERED = date_range("2026-10-04", "2026-10-08")


def made_up_log(spark, folder):
    """Messages that arrive up to three times, sometimes with another event day."""
    draw = random.Random(4)
    rows = [
        (f"SM{draw.randint(0, 25)}", event(draw.randint(3, 8)), loaded(draw.randint(4, 9)))
        for _ in range(60)
    ]
    rows += [("SM90", None, loaded(5)), ("SM91", event(5), None), ("SM91", event(5), None)]
    return read_message_log(spark, write_log(spark, folder, rows) + "/message_log.parquet")


def bag(frame):
    return sorted(map(repr, frame.collect()))


def take_in(spark, store, messages, *load_days, ids=()):
    everyone = spark.createDataFrame([(one,) for one in ids], "id string")
    rows = messages.where(F.col("data_load_date").isin([day for day in load_days if day]))
    rows = messages.where("data_load_date is null") if load_days == (None,) else rows
    nightly.take_in(spark, store, rows, everyone, COVERED, [3])


def test_load_days_in_any_order_and_twice_equal_one_run(spark, scratch):
    messages, store = made_up_log(spark, scratch + "/log"), scratch + "/store"
    days = [loaded(day) for day in range(4, 10)]
    for day in [loaded(8), loaded(5), None, loaded(5), loaded(9), loaded(4), loaded(6), loaded(7), loaded(9), None]:
        take_in(spark, store, messages, day)
    good, bad = split_invalid(messages)
    counted = first_loaded_copies(good)
    assert bag(read_report_table(spark, store)) == bag(peak_report(counted, [COVERED], [3]))
    kept = latest(spark, store).read(nightly.MESSAGES, nightly.COUNTED_SCHEMA, nightly.EVENT_DAY)
    assert bag(kept.select(*messages.columns)) == bag(counted.select(*messages.columns))
    aside = latest(spark, store).read(nightly.QUARANTINE, nightly.QUARANTINE_SCHEMA, "data_load_date")
    assert bag(aside) == bag(bad.distinct())
    assert nightly.loaded_days(spark, store) == set(days)

    before = bag(read_report_table(spark, store))
    with pytest.raises(ValueError, match="other days, widths or allow-list"):
        take_in(spark, store, messages, loaded(9), ids=["AC2"])
    assert bag(read_report_table(spark, store)) == before


def test_a_stop_leaves_the_store_as_it_was(spark, scratch, monkeypatch):
    messages, store = made_up_log(spark, scratch + "/log"), scratch + "/store"
    take_in(spark, store, messages, loaded(8))
    before = bag(read_report_table(spark, store))
    with monkeypatch.context() as patched:
        patched.setattr(day_store, "publish", lambda _: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            take_in(spark, store, messages, loaded(5))
    assert bag(read_report_table(spark, store)) == before and nightly.loaded_days(spark, store) == {loaded(8)}


def test_catching_up_equals_the_sql(spark, scratch):
    found = nightly.nightly_report_refresh(spark, tables("odd"), scratch + "/store", load_days_a_run=60)
    assert_same(found, nightly.NIGHTLY_REPORT_REFRESH_SQL, tables("odd"))
    again = nightly.nightly_report_refresh(spark, tables("odd"), scratch + "/store")
    assert_same(again, nightly.NIGHTLY_REPORT_REFRESH_SQL, tables("odd"))
    assert dt.date(2026, 10, 5) in nightly.loaded_days(spark, scratch + "/store")


def test_rows_are_not_read_again_for_the_load_days_that_they_were_chosen_by(spark, scratch, monkeypatch):
    made_up_log(spark, scratch + "/log")
    spark.createDataFrame([], "id string").write.parquet(scratch + "/log/account_allowlist.parquet")
    told = []

    def noted(spark, store, rows, allowlist, covered, widths, load_days):
        told.append(load_days)
        assert load_days == {row[0] for row in rows.select("data_load_date").distinct().collect()}
        take_in_all(spark, store, rows, allowlist, covered, widths, load_days)

    take_in_all = nightly.take_in
    monkeypatch.setattr(nightly, "take_in", noted)
    for _ in range(2):
        nightly.nightly_report_refresh(spark, scratch + "/log", scratch + "/store", load_days_a_run=4)
    assert [len(days) for days in told] == [5, 2, 1] and told[2] == {None}


def test_later_copies_leave_stored_messages_alone(spark, scratch):
    rows = [("SM1", event(5), loaded(5)), ("SM2", event(6), loaded(5)), ("SM1", event(7), loaded(6)), ("SM3", event(7), loaded(6))]
    messages = read_message_log(spark, write_log(spark, scratch + "/log", rows) + "/message_log.parquet")
    store = scratch + "/store"
    take_in(spark, store, messages, loaded(5))
    before = latest(spark, store).folders[nightly.MESSAGES]
    take_in(spark, store, messages, loaded(6))
    after = latest(spark, store).folders[nightly.MESSAGES]
    assert before.items() <= after.items() and set(after) - set(before) == {"2026-10-07"}
    kept = latest(spark, store).read(nightly.MESSAGES, nightly.COUNTED_SCHEMA, nightly.EVENT_DAY)
    assert sorted((row.message_sid, row.event_day.day) for row in kept.collect()) == [("SM1", 5), ("SM2", 6), ("SM3", 7)]


def test_subtotals_are_copied_after_the_shuffle(spark):
    totals = spark.range(10).selectExpr(
        "'SMS' as channel_name", "'Long Code' as phone_number_type", "id as provider", "id as w_minute", "id as segments"
    )
    plan = subtotal_levels(totals, ["w_minute"], ["segments"])._jdf.queryExecution().executedPlan().toString()
    # Plans are printed from the last step to the first.
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")
