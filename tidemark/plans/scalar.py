"""The scalar rules the report relies on, each pinned by a query over the log.

Every label, bucket and range rule of the report is built from a handful of
built-in functions.  These jobs apply each family to every message so that
its behaviour on real, dirty values (NULLs, blanks, high flag bits,
microsecond times) is visible and tested on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.labels import (
    ALPHA_SENDER_BIT,
    DEFAULT_COUNTRIES,
    INBOUND_BIT,
    MMS_BIT,
    SHORT_CODE_BIT,
)
from tidemark.functions.timeparts import event_day, second_of_day
from tidemark.plans.steps import messages

# ---------------------------------------------------------------- text

ADDRESS_PREFIX_SQL = """SELECT message_sid, called, called LIKE '%:%' AS has_channel,
    CASE WHEN called LIKE '%:%' THEN split_part(called, ':', 1) END AS channel_prefix
FROM message_log"""


def address_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the address name a channel, and the text before its first ':'."""
    called = F.col("called")
    has = called.contains(":")
    return messages(spark, tables_dir).select(
        "message_sid",
        "called",
        has.alias("has_channel"),
        F.when(has, F.substring_index(called, ":", 1)).alias("channel_prefix"),
    )


# ---------------------------------------------------------------- bits

FLAG_BIT_VALUES_SQL = """SELECT message_sid, flags, flags & 1 AS inbound_bit, flags & 512 AS mms_bit,
    flags & 2048 AS alpha_sender_bit, flags & 4096 AS short_code_bit
FROM message_log"""


def flag_bit_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``flags`` masked with each bit the report reads (NULL stays NULL)."""
    f = F.col("flags")
    bits = {
        "inbound_bit": INBOUND_BIT,
        "mms_bit": MMS_BIT,
        "alpha_sender_bit": ALPHA_SENDER_BIT,
        "short_code_bit": SHORT_CODE_BIT,
    }
    return messages(spark, tables_dir).select(
        "message_sid", "flags", *[f.bitwiseAND(F.lit(b).cast("bigint")).alias(n) for n, b in bits.items()]
    )


# ---------------------------------------------------------------- conditionals

NULL_AND_MEMBERSHIP_RULES_SQL = """SELECT message_sid,
    messaging_app_sid IS NOT NULL AS via_service,
    COALESCE(num_segments, 0) AS segments_or_zero,
    CASE WHEN messaging_app_sid IS NULL THEN 0 ELSE num_segments END AS service_segments,
    to_cc IN ('US', 'CA') AS report_country,
    from_type = 'LC' AND from_category = 'TF' AS toll_free
FROM message_log"""


def null_and_membership_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The NULL, COALESCE, CASE and IN rules behind totals and labels, per message."""
    app, seg = F.col("messaging_app_sid"), F.col("num_segments")
    return messages(spark, tables_dir).select(
        "message_sid",
        app.isNotNull().alias("via_service"),
        F.coalesce(seg, F.lit(0).cast("bigint")).alias("segments_or_zero"),
        F.when(app.isNull(), F.lit(0).cast("bigint")).otherwise(seg).alias("service_segments"),
        F.col("to_cc").isin(list(DEFAULT_COUNTRIES)).alias("report_country"),
        ((F.col("from_type") == "LC") & (F.col("from_category") == "TF")).alias("toll_free"),
    )


# ---------------------------------------------------------------- dates and times

EVENT_DAYS_SQL = "SELECT message_sid, date_created, CAST(date_created AS DATE) AS day FROM message_log"


def event_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar day of each event time (no time zone applied)."""
    return messages(spark, tables_dir).select("message_sid", "date_created", event_day().alias("day"))


TIME_OF_DAY_PARTS_SQL = """SELECT message_sid, hour(date_created) AS hour, minute(date_created) AS minute,
    second(date_created) AS second,
    hour(date_created) * 3600 + minute(date_created) * 60 + second(date_created) AS second_of_day
FROM message_log"""


def time_of_day_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, minute, whole second and second of the day; fractions are dropped."""
    ts = F.col("date_created")
    return messages(spark, tables_dir).select(
        "message_sid",
        F.hour(ts).cast("bigint").alias("hour"),
        F.minute(ts).cast("bigint").alias("minute"),
        F.second(ts).cast("bigint").alias("second"),
        second_of_day().cast("bigint").alias("second_of_day"),
    )


WHOLE_SECOND_STARTS_SQL = """SELECT message_sid,
    CAST(CAST(date_created AS DATE) AS TIMESTAMP)
      + to_seconds(hour(date_created) * 3600 + minute(date_created) * 60 + second(date_created)) AS whole_second
FROM message_log"""


def whole_second_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Midnight plus the whole seconds of the day: each event time cut to its second."""
    return messages(spark, tables_dir).select(
        "message_sid",
        F.timestamp_add("SECOND", second_of_day(), event_day().cast("timestamp_ntz")).alias("whole_second"),
    )


LOAD_DAY_OFFSETS_SQL = """SELECT message_sid, data_load_date,
    CAST(data_load_date - 3 AS DATE) AS three_days_before,
    CAST(data_load_date + 3 AS DATE) AS three_days_after,
    CAST(data_load_date - CAST(date_created AS DATE) AS INTEGER) AS days_after_event,
    data_load_date BETWEEN DATE '2026-10-05' AND CAST(DATE '2026-10-20' + 3 AS DATE) AS in_default_load_window
FROM message_log"""


def load_day_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-day arithmetic on load days, as range bounds use it."""
    load = F.col("data_load_date")
    return messages(spark, tables_dir).select(
        "message_sid",
        "data_load_date",
        F.date_sub(load, 3).alias("three_days_before"),
        F.date_add(load, 3).alias("three_days_after"),
        F.date_diff(load, event_day()).cast("int").alias("days_after_event"),
        load.between(F.to_date(F.lit("2026-10-05")), F.date_add(F.to_date(F.lit("2026-10-20")), 3)).alias(
            "in_default_load_window"
        ),
    )


BUCKET_ARITHMETIC_SQL = """SELECT message_sid,
    (hour(date_created) * 3600 + minute(date_created) * 60 + second(date_created)) // 7 * 7 AS start_7s,
    CAST(floor((hour(date_created) * 3600 + minute(date_created) * 60 + second(date_created)) / 3000.0) * 3000
         AS BIGINT) AS start_3000s,
    CAST(num_segments AS DOUBLE) / 7 AS segments_per_second_7s,
    CAST(CAST(num_segments AS FLOAT) AS DOUBLE) / 3 AS float_segments_per_second_3s
FROM message_log"""


def bucket_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer division, floor, multiplication and real division as buckets and rates use them."""
    sod = second_of_day().cast("bigint")
    seg = F.col("num_segments")
    return messages(spark, tables_dir).select(
        "message_sid",
        ((sod / 7).cast("bigint") * 7).alias("start_7s"),
        (F.floor(sod / F.lit(3000.0)) * 3000).cast("bigint").alias("start_3000s"),
        (seg.cast("double") / 7).alias("segments_per_second_7s"),
        (seg.cast("float").cast("double") / 3).alias("float_segments_per_second_3s"),
    )
