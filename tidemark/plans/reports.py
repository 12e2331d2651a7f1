"""Peak-rate report jobs over the stored tables.

Each job validates its parameters before reading anything, reads the message
log with its declared schema, runs the one-plan pipeline and writes the report
as CSV (header row, no index).  It returns the written report read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import sqltext
from tidemark.plans.pipeline import peak_report
from tidemark.schema import REPORT_COLUMNS
from tidemark.sinks.writers import read_csv, write_csv
from tidemark.sources.tables import read_allowlist, read_message_log, table_path
from tidemark.spec import DATERANGE, TRAILING, ReportSpec
from tidemark.workspace import fresh_path

DEFAULT_WIDTHS = (3, 7, 3000)
DEFAULT_DATE_RANGES = (("2026-10-05", "2026-10-20"),)
DEFAULT_AS_OF = dt.date(2026, 11, 28)
DEFAULT_PAIRS = ((34, 4), (34, 23), (23, 34))

# Equivalent SQL (DuckDB): the default date-range report, 2026-10-05..2026-10-20.
PEAK_REPORT_DATE_RANGE_SQL = sqltext.report_for_range("2026-10-05", "2026-10-20", "2026-10-23", DEFAULT_WIDTHS)

# Equivalent SQL (DuckDB): the default trailing report as of 2026-11-28.  Pair
# (34, 4) covers 10-25..11-23 (loads to 11-27); (34, 23) covers 10-25..11-04
# (loads to 11-08); (23, 34) is inverted and adds nothing.
PEAK_REPORT_TRAILING_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({sqltext.report_for_range(a, b, c, DEFAULT_WIDTHS)}) AS r{i}"
    for i, (a, b, c) in enumerate(
        [("2026-10-25", "2026-11-23", "2026-11-27"), ("2026-10-25", "2026-11-04", "2026-11-08")]
    )
)


def load_inputs(spark: SparkSession, tables_dir: str, allowlist_path: str | None = None):
    messages = read_message_log(spark, table_path(tables_dir, "message_log"))
    allowlist = read_allowlist(spark, allowlist_path or table_path(tables_dir, "account_allowlist"))
    return messages, allowlist


def run_report(spark: SparkSession, tables_dir: str, spec: ReportSpec, allowlist_path=None) -> DataFrame:
    """The report DataFrame for a validated spec (lazy; nothing is written)."""
    messages, allowlist = load_inputs(spark, tables_dir, allowlist_path)
    return peak_report(messages, spec.ranges, spec.widths, allowlist)


def write_report(spark: SparkSession, report: DataFrame, output: str | None, label: str, single_file=False):
    path = output or fresh_path(spark, label)
    write_csv(report, path, single_file=single_file)
    return read_csv(spark, path)


def report_date_range(
    spark: SparkSession,
    tables_dir: str,
    ranges: Sequence = DEFAULT_DATE_RANGES,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    allowlist_path: str | None = None,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Daily peak rates over explicit, inclusive date ranges, with every subtotal.

    Each range is computed alone and the outputs appended: overlapping ranges
    repeat days (possibly with different peaks, since load deadlines differ);
    an inverted range adds nothing.
    """
    spec = ReportSpec.build(DATERANGE, widths, ranges)
    report = run_report(spark, tables_dir, spec, allowlist_path)
    return write_report(spark, report, output, "report_date_range", single_file)


def report_trailing(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    pairs: Sequence = DEFAULT_PAIRS,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    allowlist_path: str | None = None,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """The same report over (start, end) day offsets back from a fixed ``as_of`` day.

    Events count from ``as_of - start`` up to ``as_of - end - 1``; loads up to
    ``as_of - end + 3``.  A pair with ``start <= end`` selects nothing.
    """
    spec = ReportSpec.build(TRAILING, widths, pairs, as_of=as_of)
    report = run_report(spark, tables_dir, spec, allowlist_path)
    return write_report(spark, report, output, "report_trailing", single_file)


# ---------------------------------------------------------------- report variants

LISTED_THROUGHPUT_REPORT_SQL = f"""WITH sel AS ({sqltext.selection("2026-10-05", "2026-10-20", "2026-10-23", False)}),
b AS ({sqltext.bucket_totals("sel", DEFAULT_WIDTHS, extra_measures=''',
         CAST(SUM(CASE WHEN account_sid IN (SELECT id FROM account_allowlist) THEN num_segments ELSE 0 END)
              AS BIGINT) AS throughput_segments''')}),
lv AS ({sqltext.levels("b", measures=["segments", "messages", "messaging_service_segments",
                                        "messaging_service_messages", "throughput_segments"])})
SELECT channel_name, phone_number_type, provider, ingress_egress, date, m_window, in_out,
       CAST(MAX(segments) AS DOUBLE) / m_window AS peak_tps,
       CAST(MAX(messages) AS DOUBLE) / m_window AS peak_mps,
       CAST(MAX(messaging_service_segments) AS DOUBLE) / m_window AS messaging_service_peak_tps,
       CAST(MAX(messaging_service_messages) AS DOUBLE) / m_window AS messaging_service_peak_mps,
       CAST(MAX(throughput_segments) AS DOUBLE) / m_window AS peak_listed_tps
FROM lv GROUP BY channel_name, phone_number_type, provider, ingress_egress, date, m_window, in_out"""


def listed_throughput_report(
    spark: SparkSession,
    tables_dir: str,
    ranges: Sequence = DEFAULT_DATE_RANGES,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    allowlist_path: str | None = None,
) -> DataFrame:
    """The date-range report over all accounts plus ``peak_listed_tps``.

    The twelfth measure is the day's largest subtotal of segments sent by
    allow-listed accounts, divided by the width.  Listed ids are made distinct
    and joined (broadcast when small), so a repeated id never multiplies rows.
    """
    from tidemark.operators.peaks import PEAK_OF
    from tidemark.plans.pipeline import level_totals, peaks_from_levels, range_bucket_totals
    from tidemark.schema import TOTAL_COLUMNS

    spec = ReportSpec.build(DATERANGE, widths, ranges)
    messages, ids = load_inputs(spark, tables_dir, allowlist_path)
    totals = range_bucket_totals(messages, spec.ranges, spec.widths, listed_ids=ids)
    levels = level_totals(totals, measures=TOTAL_COLUMNS + ["throughput_segments"])
    return peaks_from_levels(levels, peak_of={**PEAK_OF, "peak_listed_tps": "throughput_segments"})


PEAK_BUCKET_LOCATE_SQL = f"""WITH sel AS ({sqltext.selection("2026-10-05", "2026-10-20", "2026-10-23", True)}),
b AS ({sqltext.bucket_totals("sel", DEFAULT_WIDTHS)}),
lv AS ({sqltext.levels("b")}),
mx AS (SELECT *, MAX(messages) OVER (PARTITION BY channel_name, phone_number_type, provider, ingress_egress,
                                                 date, m_window, in_out) AS top FROM lv)
SELECT channel_name, phone_number_type, provider, ingress_egress, date, m_window, in_out,
       CAST(MAX(messages) AS DOUBLE) / m_window AS peak_mps,
       MIN(w_minute) FILTER (WHERE messages = top) AS peak_mps_at
FROM mx GROUP BY channel_name, phone_number_type, provider, ingress_egress, date, m_window, in_out"""


def peak_bucket_locate(
    spark: SparkSession,
    tables_dir: str,
    ranges: Sequence = DEFAULT_DATE_RANGES,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    allowlist_path: str | None = None,
) -> DataFrame:
    """For each report row, the peak message rate and the earliest bucket reaching it.

    One aggregation does both: the maximum, and ``min_by`` of the bucket start
    ordered by (messages descending, then time), so ties go to the earliest
    bucket without a second pass or a join back.
    """
    from tidemark.operators.peaks import earliest_peak_bucket
    from tidemark.plans.pipeline import RANGE_ID, level_totals, range_bucket_totals
    from tidemark.schema import REPORT_KEYS

    spec = ReportSpec.build(DATERANGE, widths, ranges)
    messages, allowlist = load_inputs(spark, tables_dir, allowlist_path)
    levels = level_totals(range_bucket_totals(messages, spec.ranges, spec.widths, allowlist))
    located = earliest_peak_bucket(levels, [RANGE_ID] + REPORT_KEYS)
    return located.select(
        *REPORT_KEYS,
        (F.col("_max_messages") / F.col("m_window")).alias("peak_mps"),
        F.col("w_minute_at_peak").alias("peak_mps_at"),
    )


# ---------------------------------------------------------------- the report in memory

PROJECT_REPORT_SQL = PEAK_REPORT_DATE_RANGE_SQL


def project_report(spark: SparkSession, tables_dir: str, widths: Sequence[int] = DEFAULT_WIDTHS) -> DataFrame:
    """The default date-range report as a DataFrame in its final eleven-column form.

    Labels already carry the report's names (``provider``, ``date``, the
    constant ``ingress_egress``), so the projection is one ``select`` that
    fixes the column order; nothing is written.
    """
    spec = ReportSpec.build(DATERANGE, widths, DEFAULT_DATE_RANGES)
    return run_report(spark, tables_dir, spec)


UNION_RANGES_PAIRS = (("2026-10-05", "2026-10-20"), ("2026-10-15", "2026-10-25"))
UNION_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({sqltext.report_for_range(a, b, c, DEFAULT_WIDTHS)}) AS r{i}"
    for i, (a, b, c) in enumerate(
        [("2026-10-05", "2026-10-20", "2026-10-23"), ("2026-10-15", "2026-10-25", "2026-10-28")]
    )
)


def union_ranges(spark: SparkSession, tables_dir: str, ranges: Sequence = UNION_RANGES_PAIRS) -> DataFrame:
    """Reports of several ranges appended, repeats kept, computed in one plan over one scan.

    Each range keeps its own rows under a ``range_id`` through every
    aggregation, which is dropped at the end; overlapping days appear once per
    range that holds them.
    """
    spec = ReportSpec.build(DATERANGE, DEFAULT_WIDTHS, ranges)
    return run_report(spark, tables_dir, spec)


LISTED_VS_OTHER_PEAKS_SQL = f"""WITH s AS ({sqltext.selection("2026-10-05", "2026-10-20", "2026-10-23", False)}),
sel AS (SELECT *, CASE WHEN account_sid IN (SELECT id FROM account_allowlist) THEN 'listed' ELSE 'other' END
                  AS account_group FROM s),
b AS ({sqltext.bucket_totals("sel", DEFAULT_WIDTHS, extra_keys="account_group, ")}),
lv AS ({sqltext.levels("b", extra_keys="account_group, ")})
{sqltext.peaks("lv", extra_keys="account_group, ")}"""


def listed_vs_other_peaks(
    spark: SparkSession,
    tables_dir: str,
    ranges: Sequence = DEFAULT_DATE_RANGES,
    widths: Sequence[int] = DEFAULT_WIDTHS,
    allowlist_path: str | None = None,
) -> DataFrame:
    """The peak report split into allow-listed and other accounts, in one pass.

    ``account_group`` is ``listed`` when the account equals a listed id
    exactly, else ``other`` (an empty list lists nobody).  It is one more fixed
    key through totals, subtotal levels and peaks, so both groups come from one
    scan and one set of shuffles.
    """
    from tidemark.operators.buckets import BUCKET_KEYS, bucket_totals
    from tidemark.operators.peaks import daily_peaks
    from tidemark.operators.selection import flag_listed_accounts
    from tidemark.operators.subtotals import subtotal_levels
    from tidemark.plans.pipeline import RANGE_ID, labelled_buckets, selected_rows
    from tidemark.schema import REPORT_KEYS

    spec = ReportSpec.build(DATERANGE, widths, ranges)
    messages, ids = load_inputs(spark, tables_dir, allowlist_path)
    rows = flag_listed_accounts(selected_rows(messages, spec.ranges), ids)
    rows = rows.withColumn("account_group", F.when(F.col("listed"), F.lit("listed")).otherwise(F.lit("other")))
    keys = [RANGE_ID, "account_group"]
    totals = bucket_totals(labelled_buckets(rows, spec.widths), keys + BUCKET_KEYS)
    levels = subtotal_levels(totals, keys + ["ingress_egress", "m_window", "date", "w_minute", "in_out"])
    return daily_peaks(levels, keys + REPORT_KEYS).select("account_group", *REPORT_COLUMNS)
