"""Each stage of the peak report as a job of its own.

These expose the report's building blocks over the whole message log: the
scan, labels, flag bits, buckets, selections, joins, bucket totals, rates,
subtotal levels and per-level rollups.  Where a stage needs a selection, it
uses the report's default one: events 2026-10-05..2026-10-20, loads up to
three days later, destinations US and CA, widths 3, 7 and 3000 seconds.
Beside each job stands the equivalent SQL (DuckDB) that tests compare it with.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.labels import (
    DEFAULT_COUNTRIES,
    channel_name,
    decoded_flags,
    direction,
    sender_type,
)
from tidemark.operators.buckets import BUCKET_KEYS, explode_widths, with_buckets, with_rates
from tidemark.operators.peaks import daily_peaks
from tidemark.operators.selection import (
    keep_countries,
    keep_event_days,
    keep_listed_accounts,
    keep_load_days,
    tag_ranges,
)
from tidemark.operators.subtotals import LEVELS
from tidemark.plans import sqltext
from tidemark.plans.pipeline import level_totals, range_bucket_totals
from tidemark.plans.reports import DEFAULT_AS_OF, DEFAULT_WIDTHS
from tidemark.schema import MESSAGE_COLUMNS, REPORT_COLUMNS, REPORT_INPUT_COLUMNS, REPORT_KEYS, TOTAL_COLUMNS
from tidemark.sources.tables import read_allowlist, read_message_log, table_path
from tidemark.spec import DEFAULT_GRACE_DAYS, date_range, date_ranges, normalize_widths, trailing_range

DEFAULT_FIRST = dt.date(2026, 10, 5)
DEFAULT_LAST = dt.date(2026, 10, 20)
DEFAULT_RANGE_PAIRS = (("2026-10-05", "2026-10-20"), ("2026-10-15", "2026-10-25"))

_SEL = sqltext.selection("2026-10-05", "2026-10-20", "2026-10-23", allowlist=False)
_BUCKETS = f"WITH sel AS ({_SEL}),\nb AS ({sqltext.bucket_totals('sel', DEFAULT_WIDTHS)})"
_LEVELS = f"{_BUCKETS},\nlv AS ({sqltext.levels('b')})"
_KEYS = "channel_name, phone_number_type, provider, ingress_egress, m_window, date, w_minute, in_out"
_ALL12 = ", ".join(MESSAGE_COLUMNS)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_log(spark, table_path(tables_dir, "message_log"))


# ---------------------------------------------------------------- scan and labels

SCAN_MESSAGES_SQL = f"SELECT {', '.join(REPORT_INPUT_COLUMNS)} FROM message_log"


def scan_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven report columns with their declared types, values unchanged."""
    return messages(spark, tables_dir).select(*REPORT_INPUT_COLUMNS)


CLASSIFY_CHANNEL_SQL = """SELECT message_sid,
    CASE WHEN called LIKE '%:%' THEN split_part(called, ':', 1)
         WHEN (flags & 512) <> 0 THEN 'MMS' ELSE 'SMS' END AS channel_name
FROM message_log"""


def classify_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's channel: the address prefix before ':', else MMS or SMS."""
    return messages(spark, tables_dir).select("message_sid", channel_name().alias("channel_name"))


CLASSIFY_SENDER_SQL = """SELECT message_sid,
    CASE WHEN called LIKE '%:%' THEN 'Channel Number'
         WHEN (flags & 2048) <> 0 THEN 'Alpha Sender'
         WHEN (flags & 4096) <> 0 THEN 'Short Code'
         WHEN from_type = 'LC' AND from_category = 'TF' THEN 'Toll Free'
         ELSE 'Long Code' END AS phone_number_type
FROM message_log"""


def classify_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's sender type, first matching rule wins."""
    return messages(spark, tables_dir).select("message_sid", sender_type().alias("phone_number_type"))


CLASSIFY_DIRECTION_SQL = """SELECT message_sid,
    CASE WHEN (flags & 1) = 0 THEN 'outbound' ELSE 'inbound' END AS in_out
FROM message_log"""


def classify_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound when the inbound bit is clear; NULL flags read as inbound."""
    return messages(spark, tables_dir).select("message_sid", direction().alias("in_out"))


DECODE_FLAGS_SQL = """SELECT message_sid, flags,
    (flags & 1) <> 0 AS is_inbound, (flags & 512) <> 0 AS is_mms,
    (flags & 2048) <> 0 AS is_alpha_sender, (flags & 4096) <> 0 AS is_short_code
FROM message_log"""


def decode_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four flag bits the report reads, as booleans (NULL when flags is NULL)."""
    cols = decoded_flags()
    return messages(spark, tables_dir).select("message_sid", "flags", *[c.alias(n) for n, c in cols.items()])


BUCKET_TIME_SQL = f"""SELECT message_sid, CAST(m_window AS INTEGER) AS m_window,
    CAST(date_created AS DATE) AS date, {sqltext.bucket_start()} AS w_minute
FROM message_log CROSS JOIN {sqltext.widths_table(DEFAULT_WIDTHS)}"""


def bucket_time(spark: SparkSession, tables_dir: str, widths: Sequence[int] = DEFAULT_WIDTHS) -> DataFrame:
    """Per message and width: calendar day and midnight-aligned bucket start."""
    rows = explode_widths(messages(spark, tables_dir).select("message_sid", "date_created"), widths)
    return with_buckets(rows).select("message_sid", "m_window", "date", "w_minute")


PROJECT_STRINGS_SQL = """SELECT message_sid,
    CASE WHEN date_created IS NULL THEN NULL
         WHEN microsecond(date_created) % 1000000 = 0 THEN strftime(date_created, '%Y-%m-%d %H:%M:%S')
         ELSE rtrim(strftime(date_created, '%Y-%m-%d %H:%M:%S.%f'), '0') END AS date_created,
    strftime(data_load_date, '%Y-%m-%d') AS data_load_date, called,
    CAST(flags AS VARCHAR) AS flags, from_type, from_category,
    CAST(provider_id AS VARCHAR) AS provider_id, CAST(num_segments AS VARCHAR) AS num_segments,
    messaging_app_sid, to_cc, account_sid
FROM message_log"""


def project_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log with every column as text, for text-only storage."""
    from tidemark.sinks.writers import as_text

    return as_text(messages(spark, tables_dir))


# ---------------------------------------------------------------- selections and joins

FILTER_DATE_RANGE_SQL = f"""SELECT {_ALL12} FROM message_log
WHERE CAST(date_created AS DATE) BETWEEN DATE '2026-10-05' AND DATE '2026-10-20'"""


def filter_date_range(spark: SparkSession, tables_dir: str, start=DEFAULT_FIRST, end=DEFAULT_LAST) -> DataFrame:
    """Messages whose event day lies in ``[start, end]``."""
    r = date_range(start, end)
    return keep_event_days(messages(spark, tables_dir), r.first_day, r.last_day)


FILTER_LOAD_RANGE_SQL = f"""SELECT {_ALL12} FROM message_log
WHERE data_load_date BETWEEN DATE '2026-10-05' AND DATE '2026-10-23'"""


def filter_load_range(
    spark: SparkSession, tables_dir: str, start=DEFAULT_FIRST, end=DEFAULT_LAST, grace_days: int = DEFAULT_GRACE_DAYS
) -> DataFrame:
    """Messages loaded from the range's first day to ``grace_days`` after its last."""
    r = date_range(start, end, grace_days)
    return keep_load_days(messages(spark, tables_dir), r.first_day, r.last_load_day)


FILTER_TRAILING_SQL = f"""SELECT {_ALL12} FROM message_log
WHERE CAST(date_created AS DATE) >= DATE '2026-10-25' AND CAST(date_created AS DATE) < DATE '2026-11-24'"""


def filter_trailing(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, start=34, end=4) -> DataFrame:
    """Event days from ``as_of - start`` up to, not including, ``as_of - end``."""
    r = trailing_range(as_of, start, end)
    if r.is_empty:
        return messages(spark, tables_dir).where(F.lit(False))
    return keep_event_days(messages(spark, tables_dir), r.first_day, r.last_day)


FILTER_LOAD_TRAILING_SQL = f"""SELECT {_ALL12} FROM message_log
WHERE data_load_date BETWEEN DATE '2026-10-25' AND DATE '2026-11-27'"""


def filter_load_trailing(
    spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, start=34, end=4, grace_days: int = DEFAULT_GRACE_DAYS
) -> DataFrame:
    """Load days from ``as_of - start`` to ``as_of - end + grace_days``."""
    r = trailing_range(as_of, start, end, grace_days)
    return keep_load_days(messages(spark, tables_dir), r.first_day, r.last_load_day)


FILTER_COUNTRY_SQL = f"SELECT {_ALL12} FROM message_log WHERE to_cc IN ('US', 'CA')"


def filter_country(spark: SparkSession, tables_dir: str, countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Messages to the listed destination codes, matched exactly."""
    return keep_countries(messages(spark, tables_dir), countries)


JOIN_ALLOWLIST_SQL = f"SELECT {_ALL12} FROM message_log WHERE {sqltext.ALLOWED}"


def join_allowlist(spark: SparkSession, tables_dir: str, allowlist_path: str | None = None) -> DataFrame:
    """Messages of listed accounts, each row as often as logged; an empty list keeps all."""
    ids = read_allowlist(spark, allowlist_path or table_path(tables_dir, "account_allowlist"))
    return keep_listed_accounts(messages(spark, tables_dir), ids)


JOIN_WIDTHS_SQL = f"""SELECT message_sid, CAST(m_window AS INTEGER) AS m_window
FROM message_log CROSS JOIN {sqltext.widths_table(DEFAULT_WIDTHS)}"""


def join_widths(spark: SparkSession, tables_dir: str, widths: Sequence[int] = DEFAULT_WIDTHS) -> DataFrame:
    """Every message paired with every distinct width."""
    return explode_widths(messages(spark, tables_dir).select("message_sid"), normalize_widths(widths))


JOIN_RANGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT {_ALL12}, CAST({i} AS INTEGER) AS range_id FROM message_log
WHERE CAST(date_created AS DATE) BETWEEN DATE '{a}' AND DATE '{b}'
  AND data_load_date BETWEEN DATE '{a}' AND DATE '{c}'"""
    for i, (a, b, c) in enumerate(
        [("2026-10-05", "2026-10-20", "2026-10-23"), ("2026-10-15", "2026-10-25", "2026-10-28")], start=1
    )
)


def join_ranges(spark: SparkSession, tables_dir: str, ranges: Sequence = DEFAULT_RANGE_PAIRS) -> DataFrame:
    """One copy of each message per date range holding it, tagged with ``range_id``."""
    return tag_ranges(messages(spark, tables_dir), date_ranges(ranges))


# ---------------------------------------------------------------- totals, rates, levels


def default_selection(spark: SparkSession, tables_dir: str, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Rows of the report's default range (events 10-05..10-20, loads to 10-23), no allow-list."""
    from tidemark.operators.selection import keep_range

    rows = keep_range(messages(spark, tables_dir), date_range(DEFAULT_FIRST, DEFAULT_LAST))
    return keep_countries(rows, countries) if countries is not None else rows



def default_bucket_totals(
    spark: SparkSession, tables_dir: str, widths=DEFAULT_WIDTHS, listed: bool = False
) -> DataFrame:
    """Bucket totals of the default selection (no allow-list filter)."""
    ids = read_allowlist(spark, table_path(tables_dir, "account_allowlist")) if listed else None
    ranges = [date_range(DEFAULT_FIRST, DEFAULT_LAST)]
    return range_bucket_totals(messages(spark, tables_dir), ranges, widths, listed_ids=ids).drop("range_id")


AGG_BUCKET_TOTALS_SQL = f"{_BUCKETS}\nSELECT {_KEYS}, segments, messages FROM b"


def agg_bucket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments and messages per non-empty bucket group."""
    return default_bucket_totals(spark, tables_dir).select(*BUCKET_KEYS, "segments", "messages")


AGG_SERVICE_TOTALS_SQL = f"{_BUCKETS}\nSELECT {_KEYS}, messaging_service_segments, messaging_service_messages FROM b"


def agg_service_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments and messages sent through a messaging service, per bucket group."""
    return default_bucket_totals(spark, tables_dir).select(
        *BUCKET_KEYS, "messaging_service_segments", "messaging_service_messages"
    )


AGG_LISTED_SEGMENTS_SQL = f"""WITH sel AS ({_SEL}),
b AS ({sqltext.bucket_totals('sel', DEFAULT_WIDTHS, extra_measures=''',
         CAST(SUM(CASE WHEN account_sid IN (SELECT id FROM account_allowlist) THEN num_segments ELSE 0 END)
              AS BIGINT) AS throughput_segments''')})
SELECT {_KEYS}, throughput_segments FROM b"""


def agg_listed_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bucket group over all accounts: segments sent by allow-listed accounts."""
    return default_bucket_totals(spark, tables_dir, listed=True).select(*BUCKET_KEYS, "throughput_segments")


PROJECT_RATES_SQL = f"""{_BUCKETS}
SELECT {_KEYS},
    CAST(segments AS DOUBLE) / m_window AS tps, CAST(messages AS DOUBLE) / m_window AS mps,
    CAST(messaging_service_segments AS DOUBLE) / m_window AS messaging_service_tps,
    CAST(messaging_service_messages AS DOUBLE) / m_window AS messaging_service_mps
FROM b"""

RATE_COLUMNS = ["tps", "mps", "messaging_service_tps", "messaging_service_mps"]


def project_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-bucket rates of each detail group, divided by the full width."""
    return with_rates(default_bucket_totals(spark, tables_dir)).select(*BUCKET_KEYS, *RATE_COLUMNS)


AGG_DAILY_PEAK_SQL = f"{_BUCKETS}\n{sqltext.peaks('b')}"


def agg_daily_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detail group's highest bucket rates per day and width, no subtotals."""
    return daily_peaks(default_bucket_totals(spark, tables_dir), REPORT_KEYS).select(*REPORT_COLUMNS)


UNION_LEVELS_SQL = f"{_LEVELS}\nSELECT * FROM lv"


def union_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bucket totals at all eight subtotal levels, told apart by ``level``."""
    ranges = [date_range(DEFAULT_FIRST, DEFAULT_LAST)]
    totals = range_bucket_totals(messages(spark, tables_dir), ranges, DEFAULT_WIDTHS)
    return level_totals(totals).select("level", *BUCKET_KEYS, *TOTAL_COLUMNS)


def _rollup_sql(level: int) -> str:
    return f"""{_LEVELS}
SELECT {_KEYS},
    CAST(segments AS DOUBLE) / m_window AS tps, CAST(messages AS DOUBLE) / m_window AS mps,
    CAST(messaging_service_segments AS DOUBLE) / m_window AS messaging_service_tps,
    CAST(messaging_service_messages AS DOUBLE) / m_window AS messaging_service_mps
FROM lv WHERE level = {level}"""


def rollup(spark: SparkSession, tables_dir: str, level: int) -> DataFrame:
    """Per-bucket subtotal rates at one level; only that level's grouping set is computed."""
    ranges = [date_range(DEFAULT_FIRST, DEFAULT_LAST)]
    totals = range_bucket_totals(messages(spark, tables_dir), ranges, DEFAULT_WIDTHS)
    return with_rates(level_totals(totals, levels=[level])).select(*BUCKET_KEYS, *RATE_COLUMNS)


ROLLUP_CHANNEL_SQL = _rollup_sql(LEVELS["channel"])
ROLLUP_SENDER_SQL = _rollup_sql(LEVELS["sender"])
ROLLUP_CHANNEL_SENDER_SQL = _rollup_sql(LEVELS["channel_sender"])
ROLLUP_CHANNEL_PROVIDER_SQL = _rollup_sql(LEVELS["channel_provider"])
ROLLUP_SENDER_PROVIDER_SQL = _rollup_sql(LEVELS["sender_provider"])
ROLLUP_PROVIDER_SQL = _rollup_sql(LEVELS["provider"])
ROLLUP_TOTAL_SQL = _rollup_sql(LEVELS["total"])


def rollup_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotal rates with channel ``ALL``."""
    return rollup(spark, tables_dir, LEVELS["channel"])


def rollup_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotal rates with sender type ``ALL``."""
    return rollup(spark, tables_dir, LEVELS["sender"])


def rollup_channel_sender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotal rates with channel and sender type ``ALL``."""
    return rollup(spark, tables_dir, LEVELS["channel_sender"])


def rollup_channel_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotal rates with channel ``ALL`` and provider -99."""
    return rollup(spark, tables_dir, LEVELS["channel_provider"])


def rollup_sender_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotal rates with sender type ``ALL`` and provider -99."""
    return rollup(spark, tables_dir, LEVELS["sender_provider"])


def rollup_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotal rates with provider -99."""
    return rollup(spark, tables_dir, LEVELS["provider"])


def rollup_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subtotal rates over all channels, sender types and providers."""
    return rollup(spark, tables_dir, LEVELS["total"])
