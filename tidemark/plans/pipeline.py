"""The peak-rate report as one lazy plan.

::

    message log
      -> country filter and the outer day bounds of all ranges   (pushed to the scan)
      -> semi join to the allow-list, if it has rows              (broadcast when small)
      -> one copy per range holding the row                       (+ range_id)
      -> labels, one copy per width, bucket start
      -> integer totals per bucket group                          shuffle 1 (partial agg first)
      -> eight subtotal levels, copied and summed in place        shuffle 2
      -> daily maxima, divided once by the width                  shuffle 3

Every shuffle is preceded by a map-side partial aggregation and keyed by
high-cardinality bucket keys, so a hot account or provider never lands whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.labels import DEFAULT_COUNTRIES, with_labels
from tidemark.operators.buckets import BUCKET_KEYS, bucket_totals, explode_widths, with_buckets
from tidemark.operators.peaks import daily_peaks
from tidemark.operators.selection import (
    flag_listed_accounts,
    keep_countries,
    keep_listed_accounts,
    keep_outer_bounds,
    tag_ranges,
)
from tidemark.operators.subtotals import subtotal_levels
from tidemark.schema import REPORT_COLUMNS, REPORT_INPUT_COLUMNS, REPORT_KEYS, TOTAL_COLUMNS
from tidemark.spec import DayRange, normalize_widths

RANGE_ID = "range_id"


def selected_rows(
    messages: DataFrame,
    ranges: Sequence[DayRange],
    allowlist: DataFrame | None = None,
    countries: Sequence[str] | None = DEFAULT_COUNTRIES,
    columns: Sequence[str] = REPORT_INPUT_COLUMNS,
) -> DataFrame:
    """Rows a report counts, one copy per range holding them, with ``range_id``."""
    rows = messages.select(*columns)
    if countries is not None:
        rows = keep_countries(rows, countries)
    # The outer bounds go first so that the allow-list join sees few rows, and
    # the join runs before rows are copied per range.
    rows = keep_outer_bounds(rows, ranges)
    if allowlist is not None:
        rows = keep_listed_accounts(rows, allowlist)
    return tag_ranges(rows, ranges)


def labelled_buckets(rows: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Add labels, one copy per width, and each copy's day and bucket start."""
    return with_buckets(explode_widths(with_labels(rows), normalize_widths(widths)))


def range_bucket_totals(
    messages: DataFrame,
    ranges: Sequence[DayRange],
    widths: Sequence[int],
    allowlist: DataFrame | None = None,
    countries: Sequence[str] | None = DEFAULT_COUNTRIES,
    listed_ids: DataFrame | None = None,
) -> DataFrame:
    """Integer totals per range and bucket group (``range_id`` + ``BUCKET_KEYS``).

    With ``listed_ids`` a fifth total, ``throughput_segments``, sums the segments
    of rows whose account is listed, over all selected rows.
    """
    rows = selected_rows(messages, ranges, allowlist, countries)
    listed = None
    if listed_ids is not None:
        rows = flag_listed_accounts(rows, listed_ids)
        listed = "listed"
    return bucket_totals(labelled_buckets(rows, widths), [RANGE_ID] + BUCKET_KEYS, listed=listed)


def level_totals(totals: DataFrame, measures: Sequence[str] = TOTAL_COLUMNS, levels=None) -> DataFrame:
    """Bucket totals at the eight subtotal levels, with ``level``."""
    fixed = [RANGE_ID, "ingress_egress", "m_window", "date", "w_minute", "in_out"]
    return subtotal_levels(totals, fixed, measures, levels)


def peaks_from_levels(levels: DataFrame, keep_range_id: bool = False, peak_of=None) -> DataFrame:
    """Daily peaks per range and report key; equal labels of different levels merge."""
    kwargs = {} if peak_of is None else {"peak_of": peak_of}
    peaks = daily_peaks(levels, [RANGE_ID] + REPORT_KEYS, **kwargs)
    names = list(REPORT_COLUMNS) if peak_of is None else REPORT_KEYS + list(peak_of)
    return peaks.select(*(([RANGE_ID] if keep_range_id else []) + names))


def peak_report(
    messages: DataFrame,
    ranges: Sequence[DayRange],
    widths: Sequence[int],
    allowlist: DataFrame | None = None,
    countries: Sequence[str] | None = DEFAULT_COUNTRIES,
    keep_range_id: bool = False,
) -> DataFrame:
    """The eleven-column daily peak report; ranges are independent and appended."""
    totals = range_bucket_totals(messages, ranges, widths, allowlist, countries)
    return peaks_from_levels(level_totals(totals), keep_range_id=keep_range_id)
