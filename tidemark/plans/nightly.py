"""The nightly job: take in newly loaded log rows, count every message once, keep the peak report up to date.

One store holds everything the job knows, and each run changes it by one rename::

    messages     the counted copy of every message, by event day
    totals       bucket totals of the messages a report selects, by event day
    report       the peak report, by event day
    quarantine   rows without an event time or a load day, with the reason, by load day

A message counts through its copy with the earliest load day. Load days may come in any order and more than once, so an
earlier copy can arrive after a later one: it then replaces that copy and withdraws it from the day it counted for.

Most nights only add rows. Their totals are added to those of their days, and only the totals of these days are read to
report them again. Messages are read in full only for days from which a copy is withdrawn.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.timeparts import event_day
from tidemark.operators.buckets import BUCKET_KEYS
from tidemark.operators.peaks import daily_peaks
from tidemark.operators.subtotals import subtotal_levels, summed_parts
from tidemark.plans import sqltext
from tidemark.plans.audits import DEDUPE_MESSAGES_SQL, first_loaded_copies, split_invalid
from tidemark.plans.pipeline import range_bucket_totals
from tidemark.plans.reports import DEFAULT_WIDTHS, load_inputs
from tidemark.plans.storage import FULL_SPAN, REPORT, read_report_table
from tidemark.schema import DIMENSIONS, MESSAGE_COLUMNS, MESSAGE_LOG_SCHEMA, REPORT_COLUMNS, REPORT_KEYS, TOTAL_COLUMNS
from tidemark.sinks.day_store import Change, change, latest
from tidemark.spec import DayRange, date_range
from tidemark.workspace import fresh_path, shared_dir

MESSAGES, TOTALS, QUARANTINE = "messages", "totals", "quarantine"
EVENT_DAY, LOAD_DAY = "event_day", "data_load_date"
COUNTED_SCHEMA = T.StructType([*MESSAGE_LOG_SCHEMA.fields, T.StructField(EVENT_DAY, T.DateType())])
QUARANTINE_SCHEMA = T.StructType([*MESSAGE_LOG_SCHEMA.fields, T.StructField("reason", T.StringType())])
#: A job that has fallen behind takes in at most so many load days in one run.
LOAD_DAYS_A_RUN = 70


def _set_aside(pending: Change, bad: DataFrame, load_days: Iterable[dt.date | None]) -> None:
    """Keep each different unusable row once, however often it arrives."""
    known = pending.read(QUARANTINE, QUARANTINE_SCHEMA, LOAD_DAY, load_days)
    pending.replace(QUARANTINE, known.unionByName(bad).select(*QUARANTINE_SCHEMA.names).distinct(), LOAD_DAY)


def _contests(pending: Change, arrived: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ids whose stored copy goes on counting, and those whose copy is withdrawn with the day it counted for.

    Ids and days are compared first. Whole rows are compared only for ids whose stored copy was not loaded earlier.
    """
    loads = arrived.select("message_sid", F.col(LOAD_DAY).alias("arrived_load"))
    held = pending.read(MESSAGES, COUNTED_SCHEMA, EVENT_DAY).select("message_sid", EVENT_DAY, LOAD_DAY)
    held = held.join(loads, "message_sid").withColumn("earlier", F.col(LOAD_DAY) < F.col("arrived_load")).checkpoint()
    open_ids = held.where("not earlier").select("message_sid")
    days = [row[0] for row in held.where("not earlier").select(EVENT_DAY).distinct().collect()]
    if not days:  # most nights: every copy of a stored message was loaded after it
        return held.select("message_sid"), held.where("not earlier").select("message_sid", EVENT_DAY)
    stored = pending.read(MESSAGES, COUNTED_SCHEMA, EVENT_DAY, days).join(open_ids, "message_sid", "left_semi")
    rivals = arrived.join(open_ids, "message_sid", "left_semi").select(*MESSAGE_COLUMNS, F.lit(True).alias("is_new"))
    # Equal copies differ in the last column only, so the stored one stays.
    both = stored.select(*MESSAGE_COLUMNS, F.lit(False).alias("is_new")).unionByName(rivals)
    winners = first_loaded_copies(both).select("message_sid", "is_new").checkpoint()
    stay = held.where("earlier").select("message_sid").unionByName(winners.where("not is_new").select("message_sid"))
    withdrawn = held.join(winners.where("is_new"), "message_sid", "left_semi").select("message_sid", EVENT_DAY)
    return stay, withdrawn.checkpoint()


def _count_once(pending: Change, good: DataFrame) -> tuple[DataFrame, set[dt.date]]:
    """Store the arrived rows that count from now on; returns them and the days that lost rows."""
    arrived = first_loaded_copies(good)
    counted, losing = arrived, set()
    if pending.days(MESSAGES):
        arrived = arrived.checkpoint()
        stay, withdrawn = _contests(pending, arrived)
        counted = arrived.join(stay, "message_sid", "left_anti")
        losing = {row[0] for row in withdrawn.select(EVENT_DAY).distinct().collect()}
        if losing:
            left = pending.read(MESSAGES, COUNTED_SCHEMA, EVENT_DAY, losing).join(withdrawn, "message_sid", "left_anti")
            pending.replace(MESSAGES, left, EVENT_DAY, covered=losing)
    return pending.add(MESSAGES, counted.select(*MESSAGE_COLUMNS, event_day().alias(EVENT_DAY)), EVENT_DAY), losing


def take_in(
    spark: SparkSession,
    store: str,
    rows: DataFrame,
    allowlist: DataFrame,
    covered: DayRange,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    load_days: Iterable[dt.date | None] | None = None,
) -> None:
    """Bring the store up to date with newly loaded log rows, of one load day or several.

    ``covered`` and ``widths`` are those of the report. They and the allow-list must be the same in every run, as
    stored totals depend on them. Taking rows in again changes nothing. A run that stops leaves the store as it was.

    ``load_days`` are all load days that ``rows`` have, None for rows without one; left out, the rows are read for them.
    """
    shared_dir(spark)
    listed = allowlist.agg(F.count_distinct("id"), F.sum(F.xxhash64("id").bitwiseAND((1 << 40) - 1))).first()
    settings = "settings " + hashlib.sha1(repr((covered, tuple(widths), tuple(listed))).encode()).hexdigest()
    good, bad = split_invalid(rows)
    with change(spark, store) as pending:
        if any(mark.startswith("settings ") and mark != settings for mark in pending.marks):
            raise ValueError(f"{store} holds a report with other days, widths or allow-list")
        if load_days is None:
            load_days = {row[0] for row in rows.select(LOAD_DAY).distinct().collect()}
        _set_aside(pending, bad, load_days)
        counted, losing = _count_once(pending, good)

        def totals(messages: DataFrame) -> DataFrame:
            return range_bucket_totals(messages, [covered], widths, allowlist).select(*BUCKET_KEYS, *TOTAL_COLUMNS)

        reported = {day for day in pending.changed_days(MESSAGES) if covered.first_day <= day <= covered.last_day}
        if reported:
            added = totals(counted.where(~F.col(EVENT_DAY).isin(losing)))
            pending.add(TOTALS, added, "date")
            again = reported & losing
            if again:
                pending.replace(TOTALS, totals(pending.read(MESSAGES, COUNTED_SCHEMA, EVENT_DAY, again)), "date", again)
            parts = pending.read(TOTALS, added.schema, "date", reported)
            summed = summed_parts(parts, BUCKET_KEYS)
            levels = subtotal_levels(summed, [key for key in BUCKET_KEYS if key not in DIMENSIONS], placed=True)
            report = daily_peaks(levels, REPORT_KEYS).select(*REPORT_COLUMNS)
            pending.replace(REPORT, report, "date", covered=reported)
        pending.marks |= {settings, *(f"loaded {day}" for day in load_days if day)}


def loaded_days(spark: SparkSession, store: str) -> set[dt.date]:
    """The load days taken in so far."""
    marks = latest(spark, store).marks
    return {dt.date.fromisoformat(mark.removeprefix("loaded ")) for mark in marks if mark.startswith("loaded ")}


NIGHTLY_REPORT_REFRESH_SQL = f"""WITH usable AS (
  SELECT * FROM message_log WHERE date_created IS NOT NULL AND data_load_date IS NOT NULL),
counted AS ({DEDUPE_MESSAGES_SQL.replace("FROM message_log", "FROM usable")}),
report AS ({sqltext.report_for_range(*FULL_SPAN, "2026-12-03", DEFAULT_WIDTHS).replace("FROM message_log", "FROM counted")})
SELECT * FROM report"""


def nightly_report_refresh(
    spark: SparkSession, tables_dir: str, store: str | None = None, load_days_a_run: int = LOAD_DAYS_A_RUN
) -> DataFrame:
    """Take in all load days of the log that the store lacks, oldest first, and return its report.

    The first run on a store has all load days to catch up with; later ones only those since.
    """
    store = store or fresh_path(spark, "nightly_report")
    messages, allowlist = load_inputs(spark, tables_dir)
    # One row per calendar day: bounded by the time span, not by the data size.
    days = {row[0] for row in messages.select(LOAD_DAY).distinct().collect()}
    waiting = sorted((days - {None}) - loaded_days(spark, store))
    # Rows without a load day cannot wait for it: they are set aside with the oldest days.
    runs = [waiting[first : first + load_days_a_run] for first in range(0, len(waiting), load_days_a_run)] or [[]]
    for load_days in runs:
        chosen = F.col(LOAD_DAY).isin(load_days)
        rows = messages.where(chosen | F.col(LOAD_DAY).isNull() if load_days == runs[0] else chosen)
        found = {*load_days, *(days & {None} if load_days == runs[0] else ())}
        take_in(spark, store, rows, allowlist, date_range(*FULL_SPAN), DEFAULT_WIDTHS, found)
    return read_report_table(spark, store)
