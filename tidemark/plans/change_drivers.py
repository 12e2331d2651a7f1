"""Which labels and accounts explain why one day's peak minute is higher or lower than another's.

Both peak minutes are reduced to counts per channel, sender type, provider and account. The group that explains most is
searched in the cube over these four, its messages are set aside, and the search goes on with the rest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.labels import SUBTOTAL_LABEL, SUBTOTAL_PROVIDER, channel_name, is_outbound, sender_type
from tidemark.functions.timeparts import bucket_start, event_day
from tidemark.sources.tables import read_message_log, table_path
from tidemark.workspace import shared_dir

COMPARED_DAYS = (dt.date(2026, 10, 8), dt.date(2026, 10, 15))
MOST_DRIVERS = 5
#: What each label reads where a group leaves it free.
LABELS = {
    "channel_name": SUBTOTAL_LABEL,
    "phone_number_type": SUBTOTAL_LABEL,
    "provider": SUBTOTAL_PROVIDER,
    "account_sid": SUBTOTAL_LABEL,
}
RESULT = (
    "rank int, channel_name string, phone_number_type string, provider bigint, account_sid string,"
    " first_messages bigint, second_messages bigint, change bigint"
)


def peak_minutes(messages: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Messages of two days' busiest minutes, per label group: ``first_messages`` and ``second_messages``."""
    sent = messages.where(is_outbound() & event_day().isin(list(days)))
    minutes = sent.withColumns({"date": event_day(), "minute": bucket_start("date_created", 60)})
    counted = minutes.groupBy("date", "minute").agg(F.count("*").alias("n"))
    peaks = counted.groupBy("date").agg(F.min_by("minute", F.struct(-F.col("n"), "minute")).alias("minute"))
    at_peak = minutes.join(peaks, ["date", "minute"], "left_semi")
    labelled = at_peak.select(
        "date", channel_name().alias("channel_name"), sender_type().alias("phone_number_type"),
        F.col("provider_id").alias("provider"), "account_sid",
    )
    first, second = (F.count_if(F.col("date") == F.lit(day)) for day in days)
    return labelled.groupBy(*LABELS).agg(first.alias("first_messages"), second.alias("second_messages"))


def change_drivers(groups: DataFrame, most: int = MOST_DRIVERS) -> DataFrame:
    """Up to ``most`` groups that drive the change, in turn, and a last row with what remains; changes add up.

    A driver is the group with most given labels among those with at least nine tenths of the largest change in the
    total's direction; ties go to the larger change, then to smaller labels. The search ends when a tenth or less of
    the change is left.
    """
    spark = groups.sparkSession
    shared_dir(spark)
    left = groups.checkpoint()
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("first_messages", "second_messages")]
    total, found = None, []
    while True:
        first, second = left.agg(*sums).first()
        total = second - first if total is None else total
        sign = 1 if total > 0 else -1
        if len(found) == most or 10 * sign * (second - first) <= abs(total):
            break
        cube = left.cube(*LABELS).agg(*sums, F.grouping_id().alias("free")).where(F.col("free") < 15)
        cube = cube.withColumn("gain", sign * (F.col("second_messages") - F.col("first_messages")))
        largest = cube.agg(F.max("gain")).first()[0]
        is_free = {name: F.col("free").bitwiseAND(8 >> place) > 0 for place, name in enumerate(LABELS)}
        shown = {name: F.when(is_free[name], F.lit(LABELS[name])).otherwise(F.col(name)) for name in LABELS}
        order = [F.bit_count("free"), F.desc("gain"), *(label.asc_nulls_first() for label in shown.values())]
        driver = cube.where(10 * F.col("gain") >= 9 * largest).orderBy(*order).first()
        given = {name: driver[name] for place, name in enumerate(LABELS) if not driver["free"] & (8 >> place)}
        labels = [given.get(name, free) for name, free in LABELS.items()]
        found.append([*labels, driver["first_messages"], driver["second_messages"]])
        inside = F.lit(True)
        for name, value in given.items():
            inside &= F.col(name).eqNullSafe(F.lit(value))
        left = left.where(~inside)
    found.append([*LABELS.values(), first, second])
    rows = [(rank, *row, row[-1] - row[-2]) for rank, row in enumerate(found, start=1)]
    return spark.createDataFrame(rows, RESULT)


def peak_change_drivers(spark: SparkSession, tables_dir: str, days: Sequence[dt.date] = COMPARED_DAYS) -> DataFrame:
    """What made the outbound peak minute of 2026-10-15 differ from that of a week before."""
    messages = read_message_log(spark, table_path(tables_dir, "message_log"))
    return change_drivers(peak_minutes(messages, days))
