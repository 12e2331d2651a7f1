"""Groups of accounts that send in the same campaigns, by label propagation between accounts and busy hours.

Accounts are never paired with each other: a label goes from the accounts to the hours they burst in and back, so an
hour in which all accounts burst costs one row per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.labels import is_outbound
from tidemark.functions.timeparts import bucket_start, event_day
from tidemark.sources.tables import read_message_log, table_path
from tidemark.workspace import shared_dir

HOUR = 3600
LEAST_MESSAGES = 10
ROUNDS = 10

_LABEL = """SELECT {to}, label FROM (
    SELECT {to}, label, row_number() OVER (PARTITION BY {to} ORDER BY COUNT(*) DESC, label) AS place
    FROM bursts JOIN {labels} USING ({by}) GROUP BY {to}, label) t WHERE place = 1"""
ACCOUNTS_BURSTING_TOGETHER_SQL = f"""WITH hours AS (
  SELECT account_sid, date_trunc('hour', date_created) AS hour, COUNT(*) AS n
  FROM message_log WHERE date_created IS NOT NULL AND (flags & 1) = 0 GROUP BY ALL),
bursts AS (SELECT account_sid, hour FROM (
  SELECT *, SUM(n) OVER (PARTITION BY account_sid, CAST(hour AS DATE)) AS of_day FROM hours) t
  WHERE n >= {LEAST_MESSAGES} AND 4 * n >= of_day),
a0 AS (SELECT DISTINCT account_sid, account_sid AS label FROM bursts),
{", ".join(f'''h{turn} AS MATERIALIZED ({_LABEL.format(to="hour", by="account_sid", labels=f"a{turn - 1}")}),
a{turn} AS MATERIALIZED ({_LABEL.format(to="account_sid", by="hour", labels=f"h{turn}")})'''
for turn in range(1, ROUNDS + 1))}
SELECT account_sid, MIN(account_sid) OVER (PARTITION BY label) AS group_id,
       COUNT(*) OVER (PARTITION BY label) AS group_accounts, bursts
FROM a{ROUNDS} JOIN (SELECT account_sid, COUNT(*) AS bursts FROM bursts GROUP BY ALL) b USING (account_sid)"""


def bursting_hours(messages: DataFrame) -> DataFrame:
    """Hours (``bucket``) in which an account sends at least ten messages and a quarter of its day."""
    sent = messages.where(is_outbound() & F.col("date_created").isNotNull())
    keys = ("account_sid", event_day().alias("date"), bucket_start("date_created", HOUR).alias("bucket"))
    hours = sent.groupBy(*keys).agg(F.count("*").alias("messages"))
    of_day = F.sum("messages").over(Window.partitionBy("account_sid", "date"))
    burst = (F.col("messages") >= LEAST_MESSAGES) & (4 * F.col("messages") >= F.col("of_day"))
    return hours.withColumn("of_day", of_day).where(burst).select("account_sid", "bucket")


def groups_by_label(bursts: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Each account's group after so many rounds in which hours and accounts take their neighbours' commonest label.

    Ties go to the smallest label, so reruns agree.
    """
    shared_dir(bursts.sparkSession)
    bursts = bursts.checkpoint()

    def take_over(labels: DataFrame, by: str, to: str) -> DataFrame:
        counted = bursts.join(labels, by).groupBy(to, "label").agg(F.count("*").alias("n"))
        return counted.groupBy(to).agg(F.min_by("label", F.struct(-F.col("n"), "label")).alias("label"))

    labels = bursts.groupBy("account_sid").agg(F.count("*").alias("bursts"))
    counts, labels = labels, labels.select("account_sid", F.col("account_sid").alias("label"))
    for _ in range(rounds):
        labels = take_over(take_over(labels, "account_sid", "bucket"), "bucket", "account_sid").checkpoint()
    groups = labels.groupBy("label").agg(F.min("account_sid").alias("group_id"), F.count("*").alias("group_accounts"))
    found = labels.join(groups, "label").join(counts, "account_sid")
    return found.select("account_sid", "group_id", "group_accounts", "bursts")


def accounts_bursting_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign group of every account that sends in bursts."""
    return groups_by_label(bursting_hours(read_message_log(spark, table_path(tables_dir, "message_log"))))
