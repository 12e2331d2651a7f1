"""Report parameters: bucket widths and day ranges, validated before any read.

A report job names bucket widths in seconds and one or more day ranges.  A
range is either explicit dates (``DATERANGE``) or a pair of day offsets back
from an as-of day (``TRAILING``).  Both become inclusive bounds on the event
day and on the load day, so the rest of the library never sees the mode.
"""

from __future__ import annotations

import datetime as dt
import numbers
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

TRAILING = "TRAILING"
DATERANGE = "DATERANGE"
MODES = (TRAILING, DATERANGE)

# Widths are stored in an int column.
MAX_WIDTH = 2**31 - 1

# Rows may load up to this many days after a range's last (offset) day.
DEFAULT_GRACE_DAYS = 3

_ISO_DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")
_WHOLE = re.compile(r"^[0-9]+\Z")


class SpecError(ValueError):
    """A report parameter that no report can run with."""


@dataclass(frozen=True)
class DayRange:
    """Inclusive bounds of one report range.

    Rows count when their event day lies in ``[first_day, last_day]`` and their
    load day in ``[first_day, last_load_day]``.  ``first_day > last_day`` is an
    inverted range: valid, but it selects nothing.
    """

    first_day: dt.date
    last_day: dt.date
    last_load_day: dt.date

    @property
    def is_empty(self) -> bool:
        return self.first_day > self.last_day


def date_range(start, end, grace_days: int = DEFAULT_GRACE_DAYS) -> DayRange:
    """Explicit dates: event days ``start..end``, loads ``start..end+grace``."""
    s, e = parse_day(start), parse_day(end)
    return DayRange(s, e, e + dt.timedelta(days=grace_days))


def trailing_range(as_of, start_offset, end_offset, grace_days: int = DEFAULT_GRACE_DAYS) -> DayRange:
    """Day offsets back from ``as_of``; the end offset is exclusive for events.

    Event days run from ``as_of - s`` to ``as_of - e - 1``; load days from
    ``as_of - s`` to ``as_of - e + grace``.
    """
    a = parse_day(as_of)
    s, e = parse_offset(start_offset), parse_offset(end_offset)
    return DayRange(
        a - dt.timedelta(days=s),
        a - dt.timedelta(days=e + 1),
        a - dt.timedelta(days=e) + dt.timedelta(days=grace_days),
    )


def parse_day(value) -> dt.date:
    """A ``datetime.date`` or strict ISO ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str) and _ISO_DAY.match(value):
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            pass
    raise SpecError(f"not a valid ISO date: {value!r}")


def parse_offset(value) -> int:
    """A whole number of days, as an integer or as decimal digits."""
    if isinstance(value, numbers.Integral) and not isinstance(value, bool) and value >= 0:
        return int(value)
    if isinstance(value, str) and _WHOLE.match(value):
        return int(value)
    raise SpecError(f"not a whole number of days: {value!r}")


def normalize_widths(widths: Iterable) -> tuple[int, ...]:
    """Distinct positive whole widths in first-seen order; anything else is an error."""
    out: list[int] = []
    for w in widths:
        if isinstance(w, bool) or not isinstance(w, numbers.Integral) or not 1 <= w <= MAX_WIDTH:
            raise SpecError(f"bucket width must be a positive whole number of seconds: {w!r}")
        if int(w) not in out:
            out.append(int(w))
    if not out:
        raise SpecError("at least one bucket width is required")
    return tuple(out)


def date_ranges(pairs: Sequence, grace_days: int = DEFAULT_GRACE_DAYS) -> tuple[DayRange, ...]:
    if not pairs:
        raise SpecError("at least one date range is required")
    return tuple(date_range(s, e, grace_days) for s, e in pairs)


def trailing_ranges(as_of, pairs: Sequence, grace_days: int = DEFAULT_GRACE_DAYS) -> tuple[DayRange, ...]:
    if not pairs:
        raise SpecError("at least one offset pair is required")
    return tuple(trailing_range(as_of, s, e, grace_days) for s, e in pairs)


@dataclass(frozen=True)
class ReportSpec:
    """A validated job spec: mode, distinct widths and resolved ranges."""

    mode: str
    widths: tuple[int, ...]
    ranges: tuple[DayRange, ...]

    @classmethod
    def build(cls, mode, widths, pairs, as_of=None, run_date=None, grace_days: int = DEFAULT_GRACE_DAYS):
        if mode not in MODES:
            raise SpecError(f"mode must be exactly TRAILING or DATERANGE, got {mode!r}")
        ws = normalize_widths(widths)
        if mode == TRAILING:
            anchor = as_of if as_of is not None else run_date
            if anchor is None:
                anchor = dt.datetime.now(dt.timezone.utc).date()
            return cls(mode, ws, trailing_ranges(anchor, pairs, grace_days))
        return cls(mode, ws, date_ranges(pairs, grace_days))
