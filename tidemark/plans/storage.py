"""Report and log storage jobs: sinks, ingest, backfill, upsert, restartable and
incremental runs.

Every replace follows one rule: new data is written completely to a fresh or
hidden location first and only then put in place (a catalog swap or one rename).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.selection import keep_countries, keep_listed_accounts, keep_range
from tidemark.plans.audits import split_invalid
from tidemark.plans.pipeline import peak_report
from tidemark.plans.reports import (
    DEFAULT_AS_OF,
    DEFAULT_DATE_RANGES,
    DEFAULT_PAIRS,
    DEFAULT_WIDTHS,
    load_inputs,
    report_date_range,
    run_report,
)
from tidemark.schema import MESSAGE_LOG_SCHEMA, REPORT_COLUMNS, REPORT_KEYS, REPORT_SCHEMA
from tidemark.sinks import files
from tidemark.sinks.day_store import change, latest
from tidemark.sinks.writers import as_text, replace_table
from tidemark.sources.tables import read_message_log, table_path
from tidemark.spec import DATERANGE, TRAILING, DayRange, ReportSpec, date_range
from tidemark.workspace import fresh_name, fresh_path

# ---------------------------------------------------------------- sinks


def sink_csv(spark: SparkSession, tables_dir: str, output: str | None = None, single_file: bool = False) -> DataFrame:
    """Write the default date-range report as CSV (header, no index), replacing the folder."""
    return report_date_range(spark, tables_dir, output=output, single_file=single_file)


def sink_table_replace(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Drop and recreate a typed catalog table from the default date-range report."""
    spec = ReportSpec.build(DATERANGE, DEFAULT_WIDTHS, DEFAULT_DATE_RANGES)
    name = table or fresh_name("peak_report")
    replace_table(run_report(spark, tables_dir, spec), name)
    return spark.table(name)


def report_to_string_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Replace a table with the default date-range report, every column stored as text."""
    spec = ReportSpec.build(DATERANGE, DEFAULT_WIDTHS, DEFAULT_DATE_RANGES)
    name = table or fresh_name("peak_report_text")
    replace_table(as_text(run_report(spark, tables_dir, spec)), name)
    return spark.table(name)


# ---------------------------------------------------------------- ingest


LOG = "log"
LOAD_DAY = "data_load_date"


def read_stored_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored message log at ``path``; empty if there is none yet."""
    return latest(spark, path).read(LOG, MESSAGE_LOG_SCHEMA, LOAD_DAY)


def ingest_log(spark: SparkSession, source: str, table: str, quarantine: str) -> DataFrame:
    """Load raw log files into a log stored by load day; quarantine unusable rows.

    The declared schema is enforced on read.  Accepted rows (event time and
    load day present) replace exactly the load days that they carry; all of
    these days appear together.  Rows without either go to the
    quarantine folder with a reason, partitioned by a stable id of their source,
    so a rerun of the same source replaces its quarantined rows too.  Values
    are copied unchanged.
    """
    rows = read_message_log(spark, source)
    good, bad = split_invalid(rows)
    # Written to the source's own partition, so that a corrected source without bad rows leaves it empty.
    source_id = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    bad.write.mode("overwrite").parquet(f"{quarantine}/source_id={source_id}")
    with change(spark, table) as pending:
        pending.replace(LOG, good, LOAD_DAY)
    return read_stored_log(spark, table)


def ingest_message_log(
    spark: SparkSession, tables_dir: str, table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Ingest the stored message log; returns the accepted rows read back from the table."""
    return ingest_log(
        spark,
        table_path(tables_dir, "message_log"),
        table or fresh_path(spark, "message_log_by_load_day"),
        quarantine or fresh_path(spark, "message_log_quarantine"),
    )


# ---------------------------------------------------------------- day-partitioned report tables

REPORT = "report"


def read_report_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored report at ``path``, in the report's column order; empty if there is none yet."""
    return latest(spark, path).read(REPORT, REPORT_SCHEMA, "date")


def overwrite_report_days(
    spark: SparkSession, report: DataFrame, path: str, covered: Iterable[dt.date] = (), marks: Iterable[str] = ()
) -> None:
    """Replace whole days of a stored report with ``report``'s rows, which may be derived from the stored ones.

    ``covered`` days without rows in ``report`` end up empty; other absent days are untouched.  All days and
    ``marks`` appear together.
    """
    with change(spark, path) as pending:
        pending.replace(REPORT, report.select(*REPORT_COLUMNS), "date", covered)
        pending.marks.update(marks)


def _same_key(a: DataFrame, b: DataFrame):
    return [a[k].eqNullSafe(b[k]) for k in REPORT_KEYS]


def merge_report(spark: SparkSession, newer: DataFrame, path: str) -> None:
    """Upsert ``newer`` into a report folder keyed by the seven report keys.

    A key in ``newer`` takes its measures; other keys keep their rows.  Only
    days that ``newer`` touches are rewritten.  NULL providers match NULL.
    """
    newer = newer.select(*REPORT_COLUMNS)
    days = newer.select("date").distinct()
    # Touched days: one row per calendar day; adaptive execution broadcasts them.
    old = read_report_table(spark, path).join(days, "date", "left_semi")
    cond = _same_key(old, newer)
    kept = old.join(newer, cond[0] if len(cond) == 1 else _and(cond), "left_anti")
    overwrite_report_days(spark, kept.unionByName(newer), path)


def _and(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


# ---------------------------------------------------------------- restartable multi-range run

RANGE_REPORT_SCHEMA = T.StructType([T.StructField("range_id", T.IntegerType())] + REPORT_SCHEMA.fields)


def run_ranges_resumable(
    spark: SparkSession,
    tables_dir: str,
    ranges: Sequence[DayRange],
    widths: Sequence[int],
    output: str,
    allowlist_path: str | None = None,
    after_range: Callable[[int], None] | None = None,
) -> DataFrame:
    """Run each range as its own committed unit; on restart, only unfinished ranges run.

    A range's rows are written under a hidden staging name and renamed to
    ``range_id=<i>`` when complete, so a partly written range is never
    visible; the ``_done`` ledger records finished ranges.  ``after_range`` is
    called after each commit (a hook for progress reporting).
    """
    parameters = repr((tables_dir, allowlist_path, list(ranges), list(widths)))
    digest = hashlib.sha1(parameters.encode("utf-8")).hexdigest()
    if set(files.list_names(spark, f"{output}/_parameters")) - {digest}:
        raise ValueError(f"{output} holds a run with other tables, ranges or widths")
    files.touch(spark, f"{output}/_parameters/{digest}")
    messages, allowlist = load_inputs(spark, tables_dir, allowlist_path)
    done = set(files.list_names(spark, f"{output}/_done"))
    for i, r in enumerate(ranges, start=1):
        if str(i) in done:
            continue
        final = f"{output}/range_id={i}"
        if not files.exists(spark, final):
            staging = f"{output}/_staging/{i}-{fresh_name('run')}"
            peak_report(messages, [r], widths, allowlist).write.parquet(staging)
            files.rename(spark, staging, final)
        files.touch(spark, f"{output}/_done/{i}")
        if after_range is not None:
            after_range(i)
    return read_range_reports(spark, output)


def read_range_reports(spark: SparkSession, output: str) -> DataFrame:
    if not files.list_names(spark, output):
        return spark.createDataFrame([], RANGE_REPORT_SCHEMA)
    df = spark.read.schema(T.StructType(REPORT_SCHEMA.fields + [RANGE_REPORT_SCHEMA["range_id"]])).parquet(output)
    return df.select("range_id", *REPORT_COLUMNS)


def report_restart_after_stop(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    pairs: Sequence = DEFAULT_PAIRS,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    output: str | None = None,
) -> DataFrame:
    """The trailing report with ``range_id``, committed range by range and resumable."""
    spec = ReportSpec.build(TRAILING, widths, pairs, as_of=as_of)
    return run_ranges_resumable(
        spark, tables_dir, spec.ranges, spec.widths, output or fresh_path(spark, "resumable_report")
    )


# ---------------------------------------------------------------- incremental by load day

FULL_SPAN = ("2026-09-01", "2026-11-30")


def incremental_report(
    spark: SparkSession,
    tables_dir: str,
    output: str,
    first_day,
    last_day,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    up_to_load_day: dt.date | None = None,
    allowlist_path: str | None = None,
) -> DataFrame:
    """Bring a date-range report folder up to date with newly loaded days.

    Load days not yet among the report's marks (and not after
    ``up_to_load_day``) are processed together: the event days they touch are
    recomputed from all rows loaded so far and their partitions replaced;
    every other day keeps its rows.  The result always equals a full
    recompute over rows loaded up to the last processed day.
    """
    r = date_range(first_day, last_day)
    messages, allowlist = load_inputs(spark, tables_dir, allowlist_path)
    done = {dt.date.fromisoformat(mark) for mark in latest(spark, output).marks}
    cap = min(r.last_load_day, up_to_load_day) if up_to_load_day else r.last_load_day
    window = DayRange(r.first_day, r.last_day, cap)
    rows = keep_countries(keep_range(messages, window))
    if allowlist is not None:
        rows = keep_listed_accounts(rows, allowlist)
    loads = [x[0] for x in rows.select("data_load_date").distinct().collect()]
    pending = sorted(d for d in loads if d not in done)
    if pending:
        touched = (
            rows.where(F.col("data_load_date").isin(pending))
            .select(F.col("date_created").cast("date").alias("d"))
            .distinct()
        )
        days = sorted(x[0] for x in touched.collect())
        processed_through = max(done.union(pending))
        selected = DayRange(r.first_day, r.last_day, min(cap, processed_through))
        report = peak_report(messages.where(F.col("date_created").cast("date").isin(days)), [selected], widths, allowlist)
        overwrite_report_days(spark, report, output, covered=days, marks=[d.isoformat() for d in pending])
    return read_report_table(spark, output)


def incremental_report_by_load_date(
    spark: SparkSession,
    tables_dir: str,
    up_to_load_day: dt.date | None = None,
    output: str | None = None,
) -> DataFrame:
    """The whole-span report kept current by load day (all load days by default)."""
    return incremental_report(
        spark, tables_dir, output or fresh_path(spark, "incremental_report"), *FULL_SPAN, up_to_load_day=up_to_load_day
    )


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

def _report_sql(first, last, load_last, widths=DEFAULT_WIDTHS) -> str:
    from tidemark.plans import sqltext

    return sqltext.report_for_range(first, last, load_last, widths)


SINK_CSV_SQL = _report_sql("2026-10-05", "2026-10-20", "2026-10-23")
SINK_TABLE_REPLACE_SQL = SINK_CSV_SQL
INGEST_MESSAGE_LOG_SQL = "SELECT * FROM message_log WHERE date_created IS NOT NULL AND data_load_date IS NOT NULL"
# Pairs (34,4) and (34,23) as of 2026-11-28; the third pair is inverted.
REPORT_RESTART_AFTER_STOP_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS range_id, * FROM ({_report_sql(a, b, c)}) AS r{i}"
    for i, (a, b, c) in [(1, ("2026-10-25", "2026-11-23", "2026-11-27")), (2, ("2026-10-25", "2026-11-04", "2026-11-08"))]
)
INCREMENTAL_REPORT_BY_LOAD_DATE_SQL = _report_sql("2026-09-01", "2026-11-30", "2026-12-03")
