"""Widths, tumbling buckets and per-bucket totals.

Totals are integers (sums and counts); rates are derived only at the end by a
single division, so results do not depend on the order of addition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timeparts import bucket_start, event_day
from tidemark.spec import normalize_widths

# Keys of one bucket group before any subtotal.
BUCKET_KEYS = [
    "channel_name",
    "phone_number_type",
    "provider",
    "ingress_egress",
    "m_window",
    "date",
    "w_minute",
    "in_out",
]


def explode_widths(df: DataFrame, widths: Sequence[int], out_col: str = "m_window") -> DataFrame:
    """One copy of each row per distinct width (an in-plan ``Generate``, no join)."""
    ws = normalize_widths(widths)
    if len(ws) == 1:
        return df.withColumn(out_col, F.lit(ws[0]).cast("int"))
    return df.withColumn(out_col, F.explode(F.array(*[F.lit(w).cast("int") for w in ws])))


def with_buckets(df: DataFrame, ts: str = "date_created", width: str = "m_window") -> DataFrame:
    """Add ``date`` (calendar day) and ``w_minute`` (bucket start from midnight)."""
    return df.withColumns({"date": event_day(ts), "w_minute": bucket_start(ts, width)})


def total_columns(segments: str = "num_segments", service: str = "messaging_app_sid", listed: str | None = None):
    """Aggregates of one bucket group.

    ``segments`` ignores NULL segment counts (0 if all are NULL).  Service
    segments count non-service rows as 0, so they are NULL only when every row
    of the group is a service row with NULL segments.
    """
    seg, svc = f"`{segments}`", f"`{service}`"
    aggs = [
        F.expr(f"coalesce(sum({seg}), 0L)").alias("segments"),
        F.expr("count(1)").alias("messages"),
        F.expr(f"sum(CASE WHEN {svc} IS NULL THEN 0L ELSE {seg} END)").alias("messaging_service_segments"),
        F.expr(f"count({svc})").alias("messaging_service_messages"),
    ]
    if listed is not None:
        aggs.append(F.expr(f"sum(CASE WHEN `{listed}` THEN {seg} ELSE 0L END)").alias("throughput_segments"))
    return aggs


def bucket_totals(df: DataFrame, keys: Sequence[str] = BUCKET_KEYS, listed: str | None = None) -> DataFrame:
    """Integer totals per non-empty bucket group (partially aggregated before the shuffle)."""
    return df.groupBy(*keys).agg(*total_columns(listed=listed))


def with_rates(df: DataFrame) -> DataFrame:
    """Per-second rates from totals, always divided by the full width."""
    w = F.col("m_window")
    return df.withColumns(
        {
            "tps": F.col("segments") / w,
            "mps": F.col("messages") / w,
            "messaging_service_tps": F.col("messaging_service_segments") / w,
            "messaging_service_mps": F.col("messaging_service_messages") / w,
        }
    )
