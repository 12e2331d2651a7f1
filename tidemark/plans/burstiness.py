"""How bursty is the traffic: peak-rate curves, peak-to-average, true sliding peaks,
and approximate distributions.

All jobs read the report's default selection (events 2026-10-05..2026-10-20,
loads to three days later, US and CA) unless stated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.labels import channel_name, direction, is_outbound
from tidemark.functions.timeparts import bucket_start, event_day
from tidemark.operators.buckets import explode_widths
from tidemark.plans import sqltext
from tidemark.plans.steps import default_selection, messages

CURVE_WIDTHS = (1, 2, 5, 10, 30, 60, 120, 300, 600, 1800, 3600)
MINUTE = 60
MICROS_PER_MINUTE = 60_000_000
# Relative rank accuracy of approximate percentiles is 1 / this.
PERCENTILE_ACCURACY = 10_000
# HyperLogLog sketch size (log2 of buckets): about 0.8% standard error.
HLL_LG_K = 14

_SEL = sqltext.selection("2026-10-05", "2026-10-20", "2026-10-23", allowlist=False)


PEAK_RATE_CURVE_SQL = f"""WITH sel AS ({_SEL}),
b AS (SELECT CAST(date_created AS DATE) AS date, in_out, CAST(m_window AS INTEGER) AS m_window,
             {sqltext.bucket_start()} AS w_minute, COUNT(*) AS n, COALESCE(SUM(num_segments), 0) AS seg
      FROM sel CROSS JOIN {sqltext.widths_table(CURVE_WIDTHS)} GROUP BY ALL)
SELECT date, in_out, m_window, CAST(MAX(n) AS DOUBLE) / m_window AS peak_mps,
       CAST(MAX(seg) AS DOUBLE) / m_window AS peak_tps
FROM b GROUP BY date, in_out, m_window"""


def peak_rate_curve(spark: SparkSession, tables_dir: str, widths: Sequence[int] = CURVE_WIDTHS) -> DataFrame:
    """Per day and direction, the total peak message and segment rate at each width."""
    rows = default_selection(spark, tables_dir).withColumn("in_out", direction())
    rows = explode_widths(rows, widths).withColumns(
        {"date": event_day(), "w_minute": bucket_start("date_created", "m_window")}
    )
    buckets = rows.groupBy("date", "in_out", "m_window", "w_minute").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("num_segments"), F.lit(0).cast("bigint")).alias("seg")
    )
    return buckets.groupBy("date", "in_out", "m_window").agg(
        (F.max("n") / F.col("m_window")).alias("peak_mps"),
        (F.max("seg") / F.col("m_window")).alias("peak_tps"),
    )


PEAK_TO_AVERAGE_RATIO_SQL = f"""WITH sel AS ({_SEL}),
b AS (SELECT CAST(date_created AS DATE) AS date, channel_name, in_out,
             {sqltext.bucket_start('60')} AS w_minute, COUNT(*) AS n
      FROM sel GROUP BY ALL)
SELECT date, channel_name, in_out, CAST(SUM(n) AS BIGINT) AS messages,
       MAX(n) / 60.0 AS peak_mps, SUM(n) / 86400.0 AS avg_mps,
       (MAX(n) / 60.0) / (SUM(n) / 86400.0) AS ratio
FROM b GROUP BY date, channel_name, in_out"""


def peak_to_average_ratio(spark: SparkSession, tables_dir: str, width: int = MINUTE) -> DataFrame:
    """Per day, channel and direction: peak rate at ``width`` over the day's average rate."""
    rows = default_selection(spark, tables_dir).withColumns({"channel_name": channel_name(), "in_out": direction()})
    rows = rows.withColumns({"date": event_day(), "w_minute": bucket_start("date_created", width)})
    buckets = rows.groupBy("date", "channel_name", "in_out", "w_minute").agg(F.count(F.lit(1)).alias("n"))
    daily = buckets.groupBy("date", "channel_name", "in_out").agg(
        F.sum("n").alias("messages"), (F.max("n") / F.lit(float(width))).alias("peak_mps")
    )
    avg = F.col("messages") / F.lit(86400.0)
    return daily.select(
        "date", "channel_name", "in_out", "messages", "peak_mps", avg.alias("avg_mps"), (F.col("peak_mps") / avg).alias("ratio")
    )


SLIDING_WINDOW_PEAK_SQL = f"""WITH sel AS ({_SEL}),
t AS (SELECT CAST(date_created AS DATE) AS date, in_out, date_created,
             epoch_us(date_created) - epoch_us(CAST(CAST(date_created AS DATE) AS TIMESTAMP)) AS us FROM sel),
c AS (SELECT *, COUNT(*) OVER (PARTITION BY date, in_out ORDER BY us
                               RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS k FROM t),
m AS (SELECT *, MAX(k) OVER (PARTITION BY date, in_out) AS top FROM c)
SELECT date, in_out, CAST(MAX(k) AS BIGINT) AS peak_messages, MAX(k) / 60.0 AS peak_mps,
       MIN(date_created) FILTER (WHERE k = top) AS window_start
FROM m GROUP BY date, in_out"""


def sliding_window_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most messages in any 60-second window of a day, not tied to bucket edges.

    A best window can always start at a message, and a window starting in
    minute ``b`` only reaches into minute ``b + 1``.  So each row is placed in
    its own minute and, as a look-ahead copy, in the previous one; a range-frame
    count per (day, direction, minute) then sees at most two minutes of rows.
    No task ever holds a whole day.
    """
    rows = default_selection(spark, tables_dir).select(
        "date_created", direction().alias("in_out"), event_day().alias("date")
    )
    us = F.timestamp_diff("MICROSECOND", F.col("date").cast("timestamp_ntz"), F.col("date_created"))
    rows = rows.withColumn("us", us).withColumn("minute", (F.col("us") / MICROS_PER_MINUTE).cast("long"))
    copies = F.array(
        F.struct(F.col("minute").alias("slot"), F.lit(True).alias("own")),
        F.struct((F.col("minute") - 1).alias("slot"), F.lit(False).alias("own")),
    )
    placed = rows.withColumn("c", F.explode(copies)).select("date", "in_out", "date_created", "us", "c.slot", "c.own")
    placed = placed.where(F.col("slot") >= 0)
    frame = Window.partitionBy("date", "in_out", "slot").orderBy("us").rangeBetween(0, MICROS_PER_MINUTE - 1)
    counted = placed.withColumn("k", F.count(F.lit(1)).over(frame)).where(F.col("own"))
    best = counted.groupBy("date", "in_out").agg(
        F.max("k").alias("peak_messages"),
        F.min_by("date_created", F.struct(-F.col("k"), F.col("date_created"))).alias("window_start"),
    )
    return best.select(
        "date", "in_out", "peak_messages", (F.col("peak_messages") / F.lit(60.0)).alias("peak_mps"), "window_start"
    )


def approx_bucket_rate_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and direction: non-empty one-minute buckets and their p50/p90/p99 rates.

    ``percentile_approx`` returns an actual bucket value whose rank is within
    1/``PERCENTILE_ACCURACY`` of the requested one.
    """
    rows = default_selection(spark, tables_dir).select(
        event_day().alias("date"), direction().alias("in_out"), bucket_start("date_created", MINUTE).alias("w")
    )
    buckets = rows.groupBy("date", "in_out", "w").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    agg = buckets.groupBy("date", "in_out").agg(F.count(F.lit(1)).alias("buckets"), q.alias("q"))
    return agg.select(
        "date",
        "in_out",
        "buckets",
        *[(F.col("q")[i] / F.lit(float(MINUTE))).alias(n) for i, n in enumerate(["p50_mps", "p90_mps", "p99_mps"])],
    )


def approx_distinct_accounts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and channel, an estimate of distinct sending accounts (outbound, whole log).

    HyperLogLog sketches merge map-side, so the shuffle carries one small
    sketch per group and task instead of every (group, account) pair.  Small
    counts are held exactly by the sketch's list mode.
    """
    rows = messages(spark, tables_dir).where(F.col("date_created").isNotNull() & is_outbound())
    rows = rows.select(event_day().alias("date"), channel_name().alias("channel_name"), "account_sid")
    return rows.groupBy("date", "channel_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("account_sid", HLL_LG_K)).alias("accounts")
    )


def approx_top_accounts(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Accounts sending at least ``min_share`` of all outbound messages, with their counts.

    Counting per account aggregates map-side first, so even an account with a
    third of all rows reaches the shuffle as one partial count per task.  The
    counts are exact, which is within any error the estimate may have.
    """
    rows = messages(spark, tables_dir).where(is_outbound()).select("account_sid")
    # One scan of the log: the total comes from the (far smaller) per-account
    # counts, kept for the second pass over them.
    per_account = rows.groupBy("account_sid").agg(F.count(F.lit(1)).alias("messages")).persist()
    total = per_account.agg(F.sum("messages")).first()[0] or 0
    if total == 0:
        return per_account.withColumn("share", F.lit(None).cast("double")).where(F.lit(False))
    return per_account.where(F.col("messages") >= F.lit(min_share * total)).withColumn(
        "share", F.col("messages") / F.lit(float(total))
    )
