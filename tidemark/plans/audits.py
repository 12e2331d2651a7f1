"""Data-quality and volume audits of the raw message log.

The log is dirty by nature (redeliveries, reloads, late and missing load
days, unknown country codes, hand-typed allow-list ids).  These jobs measure
that dirt so a report's numbers can be explained.  Each is a single
aggregation (map-side partial aggregation, one shuffle) unless noted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.labels import DEFAULT_COUNTRIES, with_labels
from tidemark.functions.timeparts import event_day
from tidemark.operators.selection import BROADCAST_ID_LIMIT, keep_countries, keep_event_days
from tidemark.plans import sqltext
from tidemark.schema import MESSAGE_COLUMNS
from tidemark.sources.tables import read_allowlist, read_message_log, table_path
from tidemark.spec import DEFAULT_GRACE_DAYS, date_range
from tidemark.workspace import fresh_path

DEFAULT_FIRST = dt.date(2026, 10, 5)
DEFAULT_LAST = dt.date(2026, 10, 20)


def _messages(spark, tables_dir):
    return read_message_log(spark, table_path(tables_dir, "message_log"))


DAILY_MESSAGE_TOTALS_SQL = f"""SELECT CAST(date_created AS DATE) AS date, channel_name, phone_number_type,
    provider_id AS provider, in_out, CAST(COUNT(*) AS BIGINT) AS messages,
    CAST(COALESCE(SUM(num_segments), 0) AS BIGINT) AS segments,
    CAST(COUNT(messaging_app_sid) AS BIGINT) AS service_messages
FROM (SELECT *, {sqltext.LABELS} FROM message_log WHERE date_created IS NOT NULL) t
GROUP BY ALL"""


def daily_message_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, segments and service messages per day and label set, whole log."""
    rows = with_labels(_messages(spark, tables_dir).where(F.col("date_created").isNotNull()))
    return (
        rows.withColumn("date", event_day())
        .groupBy("date", "channel_name", "phone_number_type", "provider", "in_out")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.coalesce(F.sum("num_segments"), F.lit(0).cast("bigint")).alias("segments"),
            F.count("messaging_app_sid").alias("service_messages"),
        )
    )


LATE_ARRIVAL_PROFILE_SQL = """SELECT CAST(date_created AS DATE) AS date,
    CAST(data_load_date - CAST(date_created AS DATE) AS INTEGER) AS lag_days,
    CAST(COUNT(*) AS BIGINT) AS messages
FROM message_log WHERE date_created IS NOT NULL
GROUP BY ALL"""


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per event day and load delay in days (NULL delay: no load day)."""
    rows = _messages(spark, tables_dir).where(F.col("date_created").isNotNull())
    return (
        rows.withColumns(
            {
                "date": event_day(),
                "lag_days": F.date_diff(F.col("data_load_date"), event_day()).cast("int"),
            }
        )
        .groupBy("date", "lag_days")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


LOAD_FILTER_AUDIT_SQL = """SELECT CAST(date_created AS DATE) AS date,
    CASE WHEN data_load_date IS NULL THEN 'no load day'
         WHEN data_load_date < DATE '2026-10-05' THEN 'loaded early'
         ELSE 'loaded late' END AS reason,
    CAST(COUNT(*) AS BIGINT) AS messages
FROM message_log
WHERE CAST(date_created AS DATE) BETWEEN DATE '2026-10-05' AND DATE '2026-10-20'
  AND to_cc IN ('US', 'CA')
  AND (data_load_date IS NULL OR data_load_date NOT BETWEEN DATE '2026-10-05' AND DATE '2026-10-23')
GROUP BY ALL"""


def load_filter_audit(
    spark: SparkSession,
    tables_dir: str,
    start=DEFAULT_FIRST,
    end=DEFAULT_LAST,
    grace_days: int = DEFAULT_GRACE_DAYS,
    countries: Sequence[str] = DEFAULT_COUNTRIES,
) -> DataFrame:
    """Messages a date-range report drops only because of their load day, by reason."""
    r = date_range(start, end, grace_days)
    rows = keep_countries(keep_event_days(_messages(spark, tables_dir), r.first_day, r.last_day), countries)
    load = F.col("data_load_date")
    reason = (
        F.when(load.isNull(), F.lit("no load day"))
        .when(load < F.lit(r.first_day), F.lit("loaded early"))
        .when(load > F.lit(r.last_load_day), F.lit("loaded late"))
    )
    return (
        rows.withColumns({"date": event_day(), "reason": reason})
        .where(F.col("reason").isNotNull())
        .groupBy("date", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


_OTHER = [c for c in MESSAGE_COLUMNS if c != "message_sid"]
_UNIFORM = " AND ".join(
    f"((COUNT({c}) = 0) OR (COUNT({c}) = COUNT(*) AND MIN({c}) = MAX({c})))" for c in _OTHER
)
DUPLICATE_MESSAGE_AUDIT_SQL = f"""SELECT message_sid, CAST(COUNT(*) AS BIGINT) AS copies,
    CAST(COUNT(DISTINCT data_load_date) AS BIGINT) AS load_days,
    {_UNIFORM} AS identical
FROM message_log GROUP BY message_sid HAVING COUNT(*) >= 2"""


def duplicate_message_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message ids logged more than once: copies, distinct load days, all copies equal?

    Copies are all equal if the smallest equals the largest (NULL equal to NULL).  An id's load days are gathered as
    a set, which holds each calendar day once at most: a distinct count would shuffle all columns a second time.
    """
    copy = F.struct(*_OTHER)
    return (
        _messages(spark, tables_dir)
        .groupBy("message_sid")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.size(F.collect_set("data_load_date")).cast("bigint").alias("load_days"),
            (F.min(copy) == F.max(copy)).alias("identical"),
        )
        .where(F.col("copies") >= 2)
    )


# Ties on the load day keep the smallest row (columns in order, NULL first),
# the rule ``first_loaded_copies`` applies.
DEDUPE_MESSAGES_SQL = f"""SELECT {', '.join(MESSAGE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY message_sid
      ORDER BY data_load_date NULLS LAST, {', '.join(c + ' NULLS FIRST' for c in MESSAGE_COLUMNS[1:])}) AS rn
  FROM message_log) t WHERE rn = 1"""


def first_loaded_copies(rows: DataFrame) -> DataFrame:
    """One row per message id: a copy with the earliest load day (NULL counts as latest).

    The minimum of a struct that starts with the load day is an aggregate with a partial (map-side)
    phase, so no id's copies are sorted or collected together.  Ties between
    differing copies resolve to the smallest row, deterministically.
    """
    rest = [c for c in rows.columns if c != "message_sid"]
    load = F.col("data_load_date")
    order = F.struct(load.isNull().alias("_late"), load.alias("_load"), *[F.col(c) for c in rest])
    kept = rows.groupBy("message_sid").agg(F.min(order).alias("_row"))
    return kept.select("message_sid", *[F.col(f"_row.{c}").alias(c) for c in rest])


def dedupe_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep one row per message id: the copy loaded first."""
    return first_loaded_copies(_messages(spark, tables_dir)).select(*MESSAGE_COLUMNS)


QUARANTINE_INVALID_MESSAGES_SQL = f"""SELECT {', '.join(MESSAGE_COLUMNS)},
    CASE WHEN date_created IS NULL THEN 'no event time' ELSE 'no load day' END AS reason
FROM message_log WHERE date_created IS NULL OR data_load_date IS NULL"""


def quarantine_reason() -> F.Column:
    return F.when(F.col("date_created").isNull(), F.lit("no event time")).when(
        F.col("data_load_date").isNull(), F.lit("no load day")
    )


def split_invalid(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows with ``reason``): rows without event time or load day."""
    tagged = rows.withColumn("reason", quarantine_reason())
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def quarantine_invalid_messages(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Set aside rows no report can select, with the reason; written to their own table."""
    _, bad = split_invalid(_messages(spark, tables_dir))
    path = output or fresh_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


COUNTRY_VOLUME_SQL = """SELECT to_cc, CASE WHEN (flags & 1) = 0 THEN 'outbound' ELSE 'inbound' END AS in_out,
    CAST(COUNT(*) AS BIGINT) AS messages, COALESCE(to_cc IN ('US', 'CA'), false) AS included
FROM message_log GROUP BY ALL"""


def country_volume(spark: SparkSession, tables_dir: str, countries: Sequence[str] = DEFAULT_COUNTRIES) -> DataFrame:
    """Messages per destination code as written and direction; which codes reports keep."""
    from tidemark.functions.labels import direction

    rows = _messages(spark, tables_dir).withColumn("in_out", direction())
    return (
        rows.groupBy("to_cc", "in_out")
        .agg(F.count(F.lit(1)).alias("messages"))
        .withColumn("included", F.coalesce(F.col("to_cc").isin(list(countries)), F.lit(False)))
    )


ALLOWLIST_UNMATCHED_IDS_SQL = """SELECT id, CAST(COUNT(*) AS BIGINT) AS times_listed
FROM account_allowlist
WHERE id NOT IN (SELECT account_sid FROM message_log)
GROUP BY id"""


def allowlist_unmatched_ids(
    spark: SparkSession, tables_dir: str, allowlist_path: str | None = None, broadcast_limit: int = BROADCAST_ID_LIMIT
) -> DataFrame:
    """Listed ids equal to no account of the log, with how often each is listed.

    A short list (size measured first) is broadcast and semi-joined to the log,
    so only matching accounts survive the scan.  A long list is joined to the
    log's distinct accounts instead; the distinct step aggregates map-side, so
    a hot account reaches the shuffle once per task, not once per row.
    """
    ids = read_allowlist(spark, allowlist_path or table_path(tables_dir, "account_allowlist"))
    counted = ids.groupBy("id").agg(F.count(F.lit(1)).alias("times_listed"))
    small = counted.limit(broadcast_limit + 1).count() <= broadcast_limit
    accounts = _messages(spark, tables_dir).select(F.col("account_sid"))
    if small:
        matched = accounts.join(F.broadcast(counted), accounts["account_sid"] == counted["id"], "left_semi").distinct()
    else:
        matched = accounts.distinct()
    return counted.join(matched, counted["id"] == matched["account_sid"], "left_anti")
