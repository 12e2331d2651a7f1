"""Forward-looking and anomaly views of throughput.

Both fit simple, explainable models with aggregates only: every series is a
group, every fitted number is a sum over its rows, so the work spreads over
the cluster however many channels, accounts or days there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.labels import DEFAULT_COUNTRIES, channel_name, direction
from tidemark.functions.timeparts import bucket_start, event_day
from tidemark.operators.selection import keep_countries
from tidemark.plans.steps import messages

MINUTE = 60
HORIZON_DAYS = 7
# Two-sided 95% band of a normal residual.
BAND_Z = 1.96
ANOMALY_Z = 4.0
ANOMALY_MIN_MESSAGES = 5


def daily_peak_history(rows: DataFrame, width: int = MINUTE) -> DataFrame:
    """Per channel, direction and day: the peak ``width``-second message rate."""
    labelled = rows.where(F.col("date_created").isNotNull()).select(
        channel_name().alias("channel_name"),
        direction().alias("in_out"),
        event_day().alias("date"),
        bucket_start("date_created", width).alias("w"),
    )
    per_bucket = labelled.groupBy("channel_name", "in_out", "date", "w").agg(F.count(F.lit(1)).alias("n"))
    return per_bucket.groupBy("channel_name", "in_out", "date").agg((F.max("n") / F.lit(float(width))).alias("peak_mps"))


def forecast_peaks(history: DataFrame, horizon: int = HORIZON_DAYS, keys=("channel_name", "in_out")) -> DataFrame:
    """Forecast ``horizon`` days after each series' last day: a trend plus a level per weekday.

    Trend and weekday levels are fitted jointly by least squares from sums
    alone: per (series, weekday) the counts and sums of x, y, xy and x^2 give
    the within-weekday slope, shared by the series, and each weekday's level
    is its mean y less slope times mean x.  A weekday never seen falls back to
    the series' overall level.  The residual spread gives a band.  Days
    without traffic are not in the history, so they do not pull the line down.
    """
    keys = list(keys)
    origin = F.lit("2000-01-01").cast("date")
    h = history.withColumns(
        {"x": F.date_diff("date", origin).cast("double"), "y": F.col("peak_mps"), "dow": F.dayofweek("date")}
    )
    by_dow = h.groupBy(*keys, "dow").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"),
        F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
    )
    within = by_dow.groupBy(*keys).agg(
        F.sum(F.col("sxy") - F.col("sx") * F.col("sy") / F.col("n")).alias("cxy"),
        F.sum(F.col("sxx") - F.col("sx") * F.col("sx") / F.col("n")).alias("cxx"),
        F.sum("n").alias("n_all"),
        F.sum("sx").alias("sx_all"),
        F.sum("sy").alias("sy_all"),
    )
    within = within.withColumn(
        "slope", F.when(F.col("cxx") > 0, F.col("cxy") / F.col("cxx")).otherwise(F.lit(0.0))
    ).withColumn("overall", (F.col("sy_all") - F.col("slope") * F.col("sx_all")) / F.col("n_all"))
    levels = by_dow.join(within.select(*keys, "slope"), keys).select(
        *keys, "dow", ((F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n")).alias("level")
    )
    fitted = h.join(levels, keys + ["dow"]).join(within.select(*keys, "slope"), keys)
    spread = fitted.groupBy(*keys).agg(
        F.sqrt(F.avg((F.col("y") - F.col("level") - F.col("slope") * F.col("x")) ** 2)).alias("sigma"),
        F.max("date").alias("last_day"),
    )
    future = within.join(spread, keys).select(
        *keys,
        "slope",
        "overall",
        "sigma",
        F.col("n_all").alias("history_days"),
        "last_day",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("ahead"),
    ).withColumn("date", F.date_add("last_day", F.col("ahead")))
    future = future.withColumns({"x": F.date_diff("date", origin).cast("double"), "dow": F.dayofweek("date")})
    out = future.join(levels, keys + ["dow"], "left")
    point = F.greatest(F.lit(0.0), F.coalesce(F.col("level"), F.col("overall")) + F.col("slope") * F.col("x"))
    band = F.lit(BAND_Z) * F.coalesce(F.col("sigma"), F.lit(0.0))
    return out.select(
        *keys,
        "date",
        point.alias("forecast_peak_mps"),
        F.greatest(F.lit(0.0), point - band).alias("lower_mps"),
        (point + band).alias("upper_mps"),
        "history_days",
    )


def forecast_daily_peak(spark: SparkSession, tables_dir: str, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Next days' peak one-minute message rates per channel and direction (US and CA traffic)."""
    rows = keep_countries(messages(spark, tables_dir), DEFAULT_COUNTRIES)
    return forecast_peaks(daily_peak_history(rows), horizon)


def minute_anomalies(
    rows: DataFrame, z_limit: float = ANOMALY_Z, min_messages: int = ANOMALY_MIN_MESSAGES, only_flagged: bool = True
) -> DataFrame:
    """One-minute buckets whose count is unusual for their account, channel and hour of day.

    The baseline of an (account, channel, hour) is every minute of that hour on
    every day of the log's span, empty minutes counting as zero.  Its mean and
    variance come from sums over non-empty minutes divided by the number of
    all minutes, so empty minutes never have to be materialised.
    """
    rows = rows.where(F.col("date_created").isNotNull())
    buckets = rows.select(
        "account_sid",
        channel_name().alias("channel_name"),
        event_day().alias("date"),
        bucket_start("date_created", MINUTE).alias("w_minute"),
    )
    per_minute = buckets.groupBy("account_sid", "channel_name", "date", "w_minute").agg(
        F.count(F.lit(1)).alias("messages")
    ).withColumn("hour", F.hour("w_minute"))
    # The day span comes from a one-column scan, not from the minute buckets.
    span = rows.agg(F.min(event_day()), F.max(event_day())).first()
    if span[0] is None:
        return per_minute.select("account_sid", "channel_name", "date", "w_minute", "messages").where(F.lit(False))
    slots = float(((span[1] - span[0]).days + 1) * MINUTE)
    base = per_minute.groupBy("account_sid", "channel_name", "hour").agg(
        (F.sum("messages") / F.lit(slots)).alias("mean"),
        (F.sum(F.col("messages") * F.col("messages")) / F.lit(slots)).alias("m2"),
    )
    base = base.withColumn("std", F.sqrt(F.greatest(F.lit(0.0), F.col("m2") - F.col("mean") * F.col("mean"))))
    scored = per_minute.join(base, ["account_sid", "channel_name", "hour"])
    z = F.when(F.col("std") > 0, (F.col("messages") - F.col("mean")) / F.col("std"))
    scored = scored.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce((F.col("z_score") >= z_limit) & (F.col("messages") >= min_messages), F.lit(False))
    )
    out = scored.select(
        "account_sid",
        "channel_name",
        "date",
        "w_minute",
        "messages",
        (F.col("messages") / F.lit(float(MINUTE))).alias("mps"),
        (F.col("mean") / F.lit(float(MINUTE))).alias("baseline_mps"),
        "z_score",
        "is_anomaly",
    )
    return out.where(F.col("is_anomaly")) if only_flagged else out


def bucket_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes whose message count stands out for their account, channel and hour of day."""
    return minute_anomalies(messages(spark, tables_dir))
