"""How many messages recent days will have once their late loads are in: a chain-ladder estimate.

Finished days show by how much a day's count grows from each day of load delay to the next. A recent day's count so far
is carried on by the growth it has still ahead. Only counts per event day and delay are combined, never message rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.timeparts import day_lit, event_day
from tidemark.sources.tables import read_message_log, table_path

NOWCAST_DAY = dt.date(2026, 11, 20)
HORIZON_DAYS = 40

LATE_LOAD_NOWCAST_SQL = f"""WITH lags AS (
  SELECT CAST(date_created AS DATE) AS date, greatest(data_load_date - CAST(date_created AS DATE), 0) AS lag, COUNT(*) AS n
  FROM message_log WHERE date_created IS NOT NULL AND data_load_date <= DATE '{NOWCAST_DAY}'
    AND CAST(date_created AS DATE) <= DATE '{NOWCAST_DAY}'
  GROUP BY ALL HAVING lag <= {HORIZON_DAYS}),
growth AS (
  SELECT k, COALESCE(SUM(n) FILTER (lag <= k + 1 AND date <= DATE '{NOWCAST_DAY}' - CAST(k + 1 AS INTEGER))
    / NULLIF(SUM(n) FILTER (lag <= k AND date <= DATE '{NOWCAST_DAY}' - CAST(k + 1 AS INTEGER)), 0), 1) AS f
  FROM range({HORIZON_DAYS}) AS steps(k) CROSS JOIN lags GROUP BY k),
days AS (SELECT date, CAST(SUM(n) AS BIGINT) AS loaded FROM lags
         WHERE date > DATE '{NOWCAST_DAY}' - {HORIZON_DAYS} GROUP BY date)
SELECT date, loaded, loaded * product(f) AS expected
FROM days JOIN growth ON k >= DATE '{NOWCAST_DAY}' - date GROUP BY date, loaded"""


def expected_counts(messages: DataFrame, as_of: dt.date = NOWCAST_DAY, horizon: int = HORIZON_DAYS) -> DataFrame:
    """For each of the last ``horizon`` days with rows: those loaded by ``as_of`` and those expected in the end.

    Rows loaded more than ``horizon`` days late count nowhere; rows loaded before their event day count as on time.
    """
    today = day_lit(as_of)
    known = messages.where((event_day() <= today) & (F.col("data_load_date") <= today))
    lag = F.greatest(F.date_diff("data_load_date", event_day()), F.lit(0))
    lags = known.groupBy(event_day().alias("date"), lag.alias("lag")).agg(F.count("*").alias("n"))
    lags = lags.where(F.col("lag") <= horizon)

    # A day counts towards a step once it is old enough to have completed it.
    completed = F.least(F.date_diff(today, "date") - 1, F.lit(horizon - 1))
    first_step = F.greatest(F.col("lag") - 1, F.lit(0))
    steps = F.when(first_step <= completed, F.sequence(first_step, completed))
    growth = lags.select("lag", "n", F.explode(steps).alias("step")).groupBy("step").agg(
        (F.sum("n") / F.sum(F.when(F.col("lag") <= F.col("step"), F.col("n")))).alias("growth")
    )
    recent = lags.where(F.col("date") > F.date_sub(today, horizon)).groupBy("date").agg(F.sum("n").alias("loaded"))
    ahead = F.sequence(F.date_diff(today, "date"), F.lit(horizon - 1))
    return (
        recent.withColumn("step", F.explode(ahead))
        .join(growth, "step", "left")
        .groupBy("date", "loaded")
        .agg(F.product(F.coalesce("growth", F.lit(1.0))).alias("factor"))
        .select("date", "loaded", (F.col("loaded") * F.col("factor")).alias("expected"))
    )


def late_load_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final message counts of the 40 days up to 2026-11-20, estimated from what had been loaded by then."""
    return expected_counts(read_message_log(spark, table_path(tables_dir, "message_log")))
