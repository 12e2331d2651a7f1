"""Jobs on how providers carry traffic: suspicious silences, and a plan that lowers the highest provider peak."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.labels import is_outbound
from tidemark.functions.timeparts import bucket_start
from tidemark.operators.selection import keep_event_days
from tidemark.sources.tables import read_message_log, table_path
from tidemark.workspace import shared_dir

FIRST_DAY, LAST_DAY = dt.date(2026, 9, 1), dt.date(2026, 11, 30)
HOURS = 24 * ((LAST_DAY - FIRST_DAY).days + 1)
WEEKS = HOURS // (24 * 7)
MOST_SILENCES = 5

PROVIDER_SILENCES_SQL = f"""WITH rows AS (
  SELECT provider_id AS provider, date_created AS t FROM message_log
  WHERE provider_id IS NOT NULL AND date_created >= DATE '{FIRST_DAY}' AND date_created < DATE '{LAST_DAY}' + 1),
hours AS (
  SELECT provider, h, CAST(DATE '{FIRST_DAY}' AS TIMESTAMP) + to_hours(h) AS start, COUNT(t) AS n
  FROM (SELECT DISTINCT provider FROM rows) p CROSS JOIN range({HOURS}) AS r(h)
  LEFT JOIN (SELECT provider, t, date_diff('hour', CAST(DATE '{FIRST_DAY}' AS TIMESTAMP), t) AS h FROM rows) c USING (provider, h)
  GROUP BY ALL),
usual AS (SELECT *, median(n) OVER (PARTITION BY provider, h % 168) AS u FROM hours),
times AS (SELECT DISTINCT provider, t FROM rows
          UNION SELECT provider, CAST(DATE '{FIRST_DAY}' AS TIMESTAMP) FROM rows
          UNION SELECT provider, CAST(DATE '{LAST_DAY}' + 1 AS TIMESTAMP) FROM rows),
gaps AS (SELECT provider, t AS a, lead(t) OVER (PARTITION BY provider ORDER BY t) AS b FROM times),
missed AS (
  SELECT g.provider, a, b,
         round(SUM(u * date_diff('microsecond', greatest(a, start), least(b, start + INTERVAL 1 HOUR))) / 3600000000, 6) AS m
  FROM gaps g JOIN usual s ON g.provider = s.provider AND a < start + INTERVAL 1 HOUR AND b > start
  WHERE b IS NOT NULL GROUP BY ALL HAVING m > 0)
SELECT provider, CAST(place AS INTEGER) AS rank, a AS silence_start, b AS silence_end, m AS missed_messages
FROM (SELECT *, row_number() OVER (PARTITION BY provider ORDER BY m DESC, a) AS place FROM missed) t
WHERE place <= {MOST_SILENCES}"""


def silences(messages: DataFrame, most: int = MOST_SILENCES) -> DataFrame:
    """Each provider's gaps in traffic in which it usually carries most messages, from September to November 2026.

    What is usual for an hour of the week is its median over the weeks. Gaps are first ranked inside each hour, and only
    the best of them meet the gaps between hours, so a busy provider's messages are never sorted in one task.
    """
    start = F.lit(FIRST_DAY).cast("date").cast("timestamp_ntz")
    offset = F.timestamp_diff("MICROSECOND", start, "date_created")
    hour_size = F.lit(3_600_000_000)
    rows = keep_event_days(messages.where("provider_id is not null"), FIRST_DAY, LAST_DAY).select(
        F.col("provider_id").alias("provider"), offset.alias("at")
    )
    times = rows.groupBy("provider", "at").agg(F.count("*").alias("n")).withColumn("hour", F.expr("at div 3600000000"))
    hours = times.groupBy("provider", "hour").agg(
        F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")
    )

    # All hours of the period, with counts usual for them and the sum of these counts before each.
    grid = hours.groupBy("provider").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("counts"))
    grid = grid.select("provider", "counts", F.explode(F.expr(f"sequence(0L, {HOURS}L)")).alias("hour"))
    of_week = F.array_sort(
        F.transform(
            F.sequence(F.lit(0), F.lit(WEEKS - 1)),
            lambda week: F.coalesce(F.col("counts")[F.col("hour") % 168 + week * 168], F.lit(0)),
        )
    )
    before = Window.partitionBy("provider").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    usual = grid.select("provider", "hour", of_week[WEEKS // 2].alias("usual")).select(
        "provider", "hour", "usual", F.coalesce(F.sum("usual").over(before), F.lit(0)).alias("usual_before")
    )

    in_hour = Window.partitionBy("provider", "hour").orderBy("at")
    inside = times.select("provider", "hour", F.lag("at").over(in_hour).alias("from"), F.col("at").alias("until"))
    longest = Window.partitionBy("provider", "hour").orderBy(F.desc("missed"), "from")
    inside = inside.where(F.col("from").isNotNull()).join(usual, ["provider", "hour"])
    inside = inside.withColumn("missed", F.round(F.col("usual") * (F.col("until") - F.col("from")) / hour_size, 6))
    inside = inside.withColumn("place", F.row_number().over(longest)).where(F.col("place") <= most)

    by_hour = Window.partitionBy("provider").orderBy("hour")
    end = F.lit(HOURS) * hour_size
    previous = F.coalesce(F.lag("last").over(by_hour), F.lit(0))
    between = hours.select("provider", previous.alias("from"), F.col("first").alias("until"))
    final = hours.groupBy("provider").agg(F.max("last").alias("from")).withColumn("until", end)
    between = between.unionByName(final).where("from < until")
    for side in ("from", "until"):
        known = usual.withColumnsRenamed({"usual": f"{side}_usual", "usual_before": f"{side}_before"})
        between = between.withColumn("hour", F.expr(f"`{side}` div 3600000000")).join(known, ["provider", "hour"]).drop("hour")
    parts = F.expr("until_usual * (until % 3600000000) - from_usual * (`from` % 3600000000)")
    between = between.withColumn("missed", F.round(F.col("until_before") - F.col("from_before") + parts / hour_size, 6))

    columns = ("provider", "from", "until", "missed")
    found = inside.select(*columns).unionByName(between.select(*columns)).where("missed > 0")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("provider").orderBy(F.desc("missed"), "from")))

    def moment(name: str) -> F.Column:
        return F.timestamp_add("MICROSECOND", F.col(name), start)

    return ranked.where(F.col("rank") <= most).select(
        "provider", "rank", moment("from").alias("silence_start"), moment("until").alias("silence_end"),
        F.col("missed").alias("missed_messages"),
    )


def provider_silences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most suspicious silences of every provider."""
    return silences(read_message_log(spark, table_path(tables_dir, "message_log")))


# ---------------------------------------------------------------- load plan

MOST_MOVES = 12
#: An account's traffic is moved in equal parts, as one account's campaign often makes the peak.
PARTS = 4
PLAN = (
    "step int, account_sid string, part int, from_provider bigint, to_provider bigint, peak_minute_messages bigint,"
    " highest_peak_before bigint, highest_peak_after bigint"
)


def busy_minutes(counts: DataFrame) -> DataFrame:
    """Minutes that can matter for the highest peak, however accounts are dealt to providers.

    No plan gets below the largest count of one part in a minute, nor below an even share of the busiest minute. So
    minutes in which all providers together have no more than that are left out, without changing any plan.
    """
    totals = counts.groupBy("minute").agg(F.sum("n").alias("total"), F.max("n").alias("single"))
    providers = counts.select("provider").distinct().count()
    floor = totals.agg(F.greatest(F.max("single"), F.ceil(F.max("total") / max(providers, 1)))).first()[0] or 0
    return counts.join(totals.where(F.col("total") > floor), "minute", "left_semi")


def load_plan(counts: DataFrame, most_moves: int = MOST_MOVES) -> DataFrame:
    """Moves of accounts' traffic between providers, in turn, each with the highest provider peak before and after it.

    ``counts`` has ``account_sid``, ``part`` (of the account's traffic), ``provider``, ``minute`` and ``n``, the messages
    sent. Each move takes one part off the provider with the highest minute, to where the higher of both is least. It is only made if no provider reaches
    the old peak by it, so the plan is never worse than the present split. Moves after the last gain are left out.
    """
    spark = counts.sparkSession
    shared_dir(spark)
    carried = counts.checkpoint()
    # One row per provider.
    peaks = dict.fromkeys((row[0] for row in carried.select("provider").distinct().collect()), 0)
    highest = carried.groupBy("provider", "minute").agg(F.sum("n").alias("n")).agg(F.max("n")).first()[0] or 0
    carried = busy_minutes(carried).checkpoint()
    moves, heights = [], [highest]
    while True:
        loads = carried.groupBy("provider", "minute").agg(F.sum("n").alias("load"))
        tops = loads.groupBy("provider").agg(F.max(F.struct("load", "minute")).alias("top")).collect()
        peaks |= {row["provider"]: row["top"]["load"] for row in tops}
        if moves:
            heights.append(max(peaks.values()))
        if len(moves) == most_moves or not tops or len(peaks) < 2:
            break
        source, (height, minute) = max(tops, key=lambda row: (row["top"]["load"], -row["provider"]))
        own = carried.where(F.col("provider") == source).groupBy("account_sid", "part", "minute").agg(F.sum("n").alias("n"))
        at_peak = own.where(F.col("minute") == F.lit(minute).cast("timestamp_ntz"))
        at_peak = at_peak.select("account_sid", "part", F.col("n").alias("relief"))
        targets = [
            F.struct(F.lit(name).alias("provider"), F.lit(peak).alias("peak")) for name, peak in peaks.items() if name != source
        ]
        tried = own.join(at_peak, ["account_sid", "part"]).select("*", F.explode(F.array(*targets)).alias("target"))
        tried = tried.select("account_sid", "part", "minute", "n", "relief", "target.*")
        reached = F.max(F.col("n") + F.coalesce("load", F.lit(0)))
        outcome = tried.join(loads, ["provider", "minute"], "left").groupBy("account_sid", "part", "provider", "relief").agg(
            F.greatest(reached, F.max("peak"), height - F.col("relief")).alias("height")
        )
        best = outcome.where(F.col("height") < height).orderBy("height", "relief", "account_sid", "part", "provider").first()
        if best is None:
            break
        moves.append((best["account_sid"], best["part"], source, best["provider"], best["relief"]))
        moved = (F.col("account_sid") == best["account_sid"]) & (F.col("part") == best["part"])
        moved &= F.col("provider") == source
        carried = carried.withColumn("provider", F.when(moved, F.lit(best["provider"])).otherwise(F.col("provider")))
        peaks[source] = 0
    useful = max((step for step in range(1, len(heights)) if heights[step] < heights[step - 1]), default=0)
    steps = zip(moves[:useful], heights, heights[1:])
    return spark.createDataFrame([(step, *move, *around) for step, (move, *around) in enumerate(steps, start=1)], PLAN)


def provider_load_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which quarters of accounts' outbound traffic to move where, so that the highest one-minute provider peak falls."""
    messages = read_message_log(spark, table_path(tables_dir, "message_log"))
    sent = messages.where(is_outbound() & F.col("date_created").isNotNull() & F.col("provider_id").isNotNull())
    part = F.pmod(F.xxhash64("message_sid"), F.lit(PARTS)).cast("int").alias("part")
    keys = ("account_sid", part, F.col("provider_id").alias("provider"), bucket_start("date_created", 60).alias("minute"))
    return load_plan(sent.groupBy(*keys).agg(F.count("*").alias("n")))
