"""Stored days change whole or not at all. All rows are made up for the tests."""

import datetime as dt

import pytest

from tidemark.sinks import day_store, files
from tidemark.sinks.day_store import StoreConflict, change, latest

SCHEMA = "name string, date date"
OLD, NEW = dt.date(1999, 12, 31), dt.date(2026, 10, 5)


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), SCHEMA)


def stored(spark, path, table="report", days=None):
    found = latest(spark, path).read(table, rows(spark).schema, "date", days)
    return sorted((row["name"], row["date"]) for row in found.collect() if row["date"]), found.where("date is null").count()


def test_days_are_replaced_added_and_emptied(spark, scratch):
    path = scratch + "/store"
    assert stored(spark, path) == ([], 0)
    with change(spark, path) as pending:
        pending.replace("report", rows(spark, ("a", OLD), ("b", NEW), ("c", None)), "date")
    with change(spark, path) as pending:
        written = pending.add("report", rows(spark, ("d", NEW)), "date")
        assert [row["name"] for row in written.collect()] == ["d"]
        assert pending.read("report", written.schema, "date", [NEW]).count() == 2
    assert stored(spark, path) == ([("a", OLD), ("b", NEW), ("d", NEW)], 1)
    assert stored(spark, path, days=[OLD, None]) == ([("a", OLD)], 1)
    with change(spark, path) as pending:
        kept = pending.read("report", written.schema, "date").where("name = 'd'")
        pending.replace("report", kept, "date", covered=[OLD, None])
    assert stored(spark, path) == ([("d", NEW)], 0)


def test_a_change_knows_its_days_without_reading_rows(spark, scratch):
    path = scratch + "/store"
    with change(spark, path) as pending:
        pending.add("report", rows(spark, ("a", OLD), ("b", None)), "date")
        assert pending.changed_days("report") == {OLD, None}
    with change(spark, path) as pending:
        assert pending.changed_days("report") == pending.changed_days("log") == set()
        pending.add("report", rows(spark, ("c", NEW)), "date")
        pending.replace("report", rows(spark), "date", covered=[OLD])
        assert pending.changed_days("report") == {OLD, NEW}
    assert stored(spark, path) == ([("c", NEW)], 1)


@pytest.mark.parametrize("step", ["write_text", "exists", "rename"])
def test_a_stop_at_any_step_leaves_all_tables_as_they_were(spark, scratch, monkeypatch, step):
    path = scratch + "/store"

    def write(name):
        with change(spark, path) as pending:
            for table in ("report", "log"):
                pending.replace(table, rows(spark, (name, NEW)), "date", covered=[OLD])
            pending.marks.add(name)

    write("old")
    with monkeypatch.context() as patched:
        patched.setattr(files, step, lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            write("new")
    assert stored(spark, path) == stored(spark, path, "log") == ([("old", NEW)], 0)
    write("new")
    assert stored(spark, path) == stored(spark, path, "log") == ([("new", NEW)], 0)
    assert latest(spark, path).marks == {"old", "new"}


def test_the_second_of_two_overlapping_changes_fails(spark, scratch):
    path = scratch + "/store"
    with pytest.raises(StoreConflict), change(spark, path) as outer:
        outer.add("report", rows(spark, ("outer", NEW)), "date")
        with change(spark, path) as inner:
            inner.add("report", rows(spark, ("inner", NEW)), "date")
    assert stored(spark, path) == ([("inner", NEW)], 0)
    assert day_store.latest(spark, path).version == 1
