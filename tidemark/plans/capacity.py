"""Capacity views: when peaks happen, and which provider carries them.

Both read the whole log's US and CA traffic in one-minute buckets from
midnight, aggregated map-side before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.labels import DEFAULT_COUNTRIES, channel_name, direction
from tidemark.functions.timeparts import bucket_start, event_day
from tidemark.operators.selection import keep_countries
from tidemark.plans import sqltext
from tidemark.plans.steps import messages

MINUTE = 60

_ROWS = f"""SELECT *, {sqltext.LABELS}, CAST(date_created AS DATE) AS day, {sqltext.bucket_start('60')} AS w
FROM message_log WHERE date_created IS NOT NULL AND to_cc IN ('US', 'CA')"""


def _minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = keep_countries(messages(spark, tables_dir), DEFAULT_COUNTRIES).where(F.col("date_created").isNotNull())
    return rows.select(
        channel_name().alias("channel_name"),
        direction().alias("in_out"),
        "provider_id",
        event_day().alias("date"),
        bucket_start("date_created", MINUTE).alias("w_minute"),
    )


HOURLY_PEAK_PROFILE_SQL = f"""WITH r AS ({_ROWS}),
m AS (SELECT channel_name, in_out, day, w, COUNT(*) AS n FROM r GROUP BY ALL),
h AS (SELECT channel_name, in_out, day, hour(w) AS hr, MAX(n) / 60.0 AS peak FROM m GROUP BY ALL)
SELECT channel_name, in_out, CAST(dayofweek(day) + 1 AS INTEGER) AS weekday, CAST(hr AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS days, AVG(peak) AS avg_peak_mps, MAX(peak) AS max_peak_mps
FROM h GROUP BY channel_name, in_out, dayofweek(day), hr"""


def hourly_peak_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel, direction, weekday (1 = Sunday) and hour: the typical and highest
    peak one-minute message rate, over the days that hour had traffic."""
    per_minute = _minutes(spark, tables_dir).groupBy("channel_name", "in_out", "date", "w_minute").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_hour = per_minute.groupBy("channel_name", "in_out", "date", F.hour("w_minute").alias("hour")).agg(
        (F.max("n") / F.lit(float(MINUTE))).alias("peak")
    )
    keys = ["channel_name", "in_out", F.dayofweek("date").alias("weekday"), F.col("hour").cast("int").alias("hour")]
    return per_hour.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("days"), F.avg("peak").alias("avg_peak_mps"), F.max("peak").alias("max_peak_mps")
    )


PROVIDER_PEAK_SHARE_SQL = f"""WITH r AS ({_ROWS}),
m AS (SELECT channel_name, day, w, COUNT(*) AS n FROM r GROUP BY ALL),
p AS (SELECT channel_name, day, w, n FROM (
        SELECT *, row_number() OVER (PARTITION BY channel_name, day ORDER BY n DESC, w) AS rk FROM m) t WHERE rk = 1),
c AS (SELECT r.channel_name, r.day, r.provider_id, COUNT(*) AS k
      FROM r JOIN p ON r.channel_name = p.channel_name AND r.day = p.day AND r.w = p.w GROUP BY ALL)
SELECT c.day AS date, c.channel_name, p.w AS peak_minute, CAST(p.n AS BIGINT) AS minute_messages,
       c.provider_id AS provider, CAST(c.k AS BIGINT) AS messages, CAST(c.k AS DOUBLE) / p.n AS share
FROM c JOIN p ON c.channel_name = p.channel_name AND c.day = p.day"""


def provider_peak_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and channel, the busiest minute (earliest on ties) and each provider's share of it.

    Peak minutes are one row per day and channel; adaptive execution
    broadcasts them once their measured size proves small (a sort-merge join
    otherwise).  Only per-provider minute counts are joined, never message rows.
    """
    per_provider = _minutes(spark, tables_dir).groupBy("channel_name", "date", "w_minute", "provider_id").agg(
        F.count(F.lit(1)).alias("messages")
    )
    per_minute = per_provider.groupBy("channel_name", "date", "w_minute").agg(F.sum("messages").alias("total"))
    peaks = per_minute.groupBy("channel_name", "date").agg(
        F.min_by("w_minute", F.struct(-F.col("total"), F.col("w_minute"))).alias("w_minute"),
        F.max("total").alias("minute_messages"),
    )
    at_peak = per_provider.join(peaks, ["channel_name", "date", "w_minute"])
    return at_peak.select(
        "date",
        "channel_name",
        F.col("w_minute").alias("peak_minute"),
        "minute_messages",
        F.col("provider_id").alias("provider"),
        "messages",
        (F.col("messages") / F.col("minute_messages")).alias("share"),
    )
