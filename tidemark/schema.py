"""Declared schemas of the message log, the allow-list, job specs and reports."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("message_sid", T.StringType()),
        T.StructField("date_created", T.TimestampNTZType()),
        T.StructField("data_load_date", T.DateType()),
        T.StructField("called", T.StringType()),
        T.StructField("flags", T.LongType()),
        T.StructField("from_type", T.StringType()),
        T.StructField("from_category", T.StringType()),
        T.StructField("provider_id", T.LongType()),
        T.StructField("num_segments", T.LongType()),
        T.StructField("messaging_app_sid", T.StringType()),
        T.StructField("to_cc", T.StringType()),
        T.StructField("account_sid", T.StringType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_LOG_SCHEMA.fields]

# The eleven columns a throughput report reads (the id is not needed).
REPORT_INPUT_COLUMNS = MESSAGE_COLUMNS[1:]

ALLOWLIST_SCHEMA = T.StructType([T.StructField("id", T.StringType())])

REPORT_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("choice", T.StringType()),
        T.StructField("widths", T.ArrayType(T.LongType())),
        T.StructField(
            "combinations",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("range_start", T.StringType()),
                        T.StructField("range_end", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("as_of", T.DateType()),
    ]
)

# Dimensions that subtotals roll up, in grouping-id bit order (channel is the
# most significant bit, provider the least).
DIMENSIONS = ["channel_name", "phone_number_type", "provider"]

REPORT_KEYS = [
    "channel_name",
    "phone_number_type",
    "provider",
    "ingress_egress",
    "date",
    "m_window",
    "in_out",
]
PEAK_COLUMNS = [
    "peak_tps",
    "peak_mps",
    "messaging_service_peak_tps",
    "messaging_service_peak_mps",
]
REPORT_COLUMNS = REPORT_KEYS + PEAK_COLUMNS

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("channel_name", T.StringType()),
        T.StructField("phone_number_type", T.StringType()),
        T.StructField("provider", T.LongType()),
        T.StructField("ingress_egress", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("m_window", T.IntegerType()),
        T.StructField("in_out", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in PEAK_COLUMNS]
)

# Bucket-level totals carried from the first aggregation to the peaks.
TOTAL_COLUMNS = [
    "segments",
    "messages",
    "messaging_service_segments",
    "messaging_service_messages",
]
