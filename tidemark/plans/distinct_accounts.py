"""Distinct senders of any span of days from one stored sketch per day.

A theta sketch keeps the smallest hashes of the accounts of a day: all of them while they are few, then a fixed number.
Sketches of several days merge into that of their union, so an account active on many days counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.labels import is_outbound
from tidemark.functions.timeparts import day_lit, event_day
from tidemark.operators.selection import keep_event_days
from tidemark.plans.storage import FULL_SPAN
from tidemark.sources.tables import read_message_log, table_path
from tidemark.spec import parse_day
from tidemark.workspace import fresh_path

#: A sketch keeps up to 2 ** 14 hashes (128 KB): a standard error of 0.8 %, and exact counts below that number.
SKETCH_BITS = 14


def store_daily_senders(messages: DataFrame, path: str, first_day: dt.date, last_day: dt.date) -> None:
    """Write one sketch of the accounts that sent messages for each day with any."""
    sent = keep_event_days(messages.where(is_outbound()), first_day, last_day)
    daily = sent.groupBy(event_day().alias("date")).agg(F.theta_sketch_agg("account_sid", SKETCH_BITS).alias("senders"))
    daily.write.mode("overwrite").parquet(path)


def distinct_senders(daily: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """The estimated number of senders for every span of days in a period, from the daily sketches alone.

    Each first day is one running union over the days that follow.
    """
    span = F.sequence(day_lit(first_day), day_lit(last_day))
    days = daily.sparkSession.range(1).select(F.explode(span).alias("date")).join(daily, "date", "left")
    spans = days.withColumn("first_day", F.explode(F.sequence(day_lit(first_day), F.col("date"))))
    so_far = Window.partitionBy("first_day").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    union = F.theta_union_agg("senders", SKETCH_BITS).over(so_far)
    return spans.select(
        "first_day",
        F.col("date").alias("last_day"),
        F.coalesce(F.theta_sketch_estimate(union), F.lit(0)).cast("long").alias("accounts"),
    )


def distinct_accounts_any_period(spark: SparkSession, tables_dir: str, sketches: str | None = None) -> DataFrame:
    """Store daily sketches of the senders from September to November 2026, then answer every span from them."""
    period = [parse_day(day) for day in FULL_SPAN]
    sketches = sketches or fresh_path(spark, "daily_senders")
    store_daily_senders(read_message_log(spark, table_path(tables_dir, "message_log")), sketches, *period)
    return distinct_senders(spark.read.parquet(sketches), *period)
