"""Jobs on a message log that is stored as a table partitioned by load day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparts import event_day
from tidemark.operators.selection import flag_listed_accounts, keep_event_days
from tidemark.plans.pipeline import peak_report
from tidemark.plans.reports import DEFAULT_DATE_RANGES, DEFAULT_WIDTHS, PEAK_REPORT_DATE_RANGE_SQL, load_inputs
from tidemark.plans.storage import LOAD_DAY, LOG, overwrite_report_days, read_report_table, read_stored_log
from tidemark.schema import MESSAGE_COLUMNS
from tidemark.sinks.day_store import change
from tidemark.spec import DATERANGE, ReportSpec
from tidemark.workspace import fresh_path

def store_log(messages: DataFrame, path: str) -> DataFrame:
    """Replace the stored log at ``path`` with all rows of ``messages``, one folder per load day.

    Rows without a load day get a folder of their own. Large days are split over several files.
    """
    with change(messages.sparkSession, path) as pending:
        pending.replace(LOG, messages, LOAD_DAY, covered=pending.days(LOG))
    return read_stored_log(messages.sparkSession, path)


REPORT_PARTITIONED_LOG_SQL = PEAK_REPORT_DATE_RANGE_SQL


def report_partitioned_log(
    spark: SparkSession,
    tables_dir: str,
    ranges: Sequence = DEFAULT_DATE_RANGES,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    log_path: str | None = None,
) -> DataFrame:
    """Store the log by load day, then run the date-range report on only the load days that its ranges allow."""
    spec = ReportSpec.build(DATERANGE, widths, ranges)
    messages, allowlist = load_inputs(spark, tables_dir)
    stored = store_log(messages, log_path or fresh_path(spark, "log_by_load_day"))
    return peak_report(stored, spec.ranges, spec.widths, allowlist)


def delete_accounts(
    spark: SparkSession,
    log_path: str,
    report_path: str,
    ids: DataFrame,
    days: Sequence[str] = DEFAULT_DATE_RANGES[0],
    widths: Sequence[int] = DEFAULT_WIDTHS,
) -> DataFrame:
    """Delete accounts' messages from a stored log and correct the stored report over all accounts.

    ``ids`` holds the account ids as ``id``; they match exactly, and an empty list deletes nothing. The report is
    corrected first, for the event days that lose messages. So a run that stops halfway leaves messages in the log
    for every day still to be corrected, and running it again completes the work. Returns the report.
    """
    covered = ReportSpec.build(DATERANGE, widths, [days]).ranges[0]
    flagged = flag_listed_accounts(read_stored_log(spark, log_path), ids, out_col="_deleted")
    deleted, kept = flagged.where("_deleted"), flagged.where("not _deleted").select(*MESSAGE_COLUMNS)

    lost = keep_event_days(deleted, covered.first_day, covered.last_day).select(event_day().alias("day")).distinct()
    event_days = [row["day"] for row in lost.collect()]
    if event_days:
        report = peak_report(kept.where(event_day().isin(event_days)), [covered], widths)
        overwrite_report_days(spark, report, report_path, covered=event_days)

    load_days = [row[LOAD_DAY] for row in deleted.select(LOAD_DAY).distinct().collect()]
    if load_days:
        held = F.col(LOAD_DAY).isin([day for day in load_days if day])
        _replace_load_days(kept.where(held | F.col(LOAD_DAY).isNull() if None in load_days else held), load_days, log_path)
    return read_report_table(spark, report_path)


def _replace_load_days(rows: DataFrame, load_days: list, path: str) -> None:
    """Put ``rows`` in place of all rows of ``load_days``; days without rows end up empty."""
    with change(rows.sparkSession, path) as pending:
        pending.replace(LOG, rows, LOAD_DAY, covered=load_days)
