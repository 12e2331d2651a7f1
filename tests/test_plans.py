"""Physical plans: one scan of the log, filters at the scan, no Python stage."""

import datetime as dt
import os

from tests.conftest import tables
from tidemark.plans.pipeline import peak_report
from tidemark.plans.reports import load_inputs
from tidemark.spec import trailing_ranges

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    """The formatted explain text, which lists each scan's pushed filters in full."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _log_scans(plan: str) -> list[str]:
    """Detail blocks of the scans of the message log."""
    blocks = plan.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and "message_log" in b]


def test_trailing_report_plan(spark):
    messages, allowlist = load_inputs(spark, tables("sf0.01"))
    ranges = trailing_ranges(dt.date(2026, 11, 28), [(34, 4), (34, 23), (23, 34)])
    plan = _plan(peak_report(messages, ranges, [3, 7, 3000], allowlist))
    scans = _log_scans(plan)
    assert len(scans) == 1
    assert "In(to_cc, [CA,US])" in scans[0]
    assert "GreaterThanOrEqual(data_load_date,2026-10-25)" in scans[0]
    assert "LessThanOrEqual(data_load_date,2026-11-27)" in scans[0]
    assert "message_sid" not in scans[0].split("ReadSchema")[1]
    assert not any(node in plan for node in PYTHON_NODES + PAIR_JOINS)
    shuffles = [b for b in plan.split("\n\n") if b.lstrip().startswith("(") and "Exchange" in b.split("\n")[0]]
    shuffles = [b for b in shuffles if "BroadcastExchange" not in b.split("\n")[0]]
    assert len(shuffles) == 3
