"""For allow-list ids that match no account, the account that was probably meant.

Texts within two changes of each other share at least one of three pieces unchanged, moved by two places at most. So ids
meet only accounts that have such a piece, and only these pairs are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.reports import load_inputs

MOST_CHANGES = 2

ALLOWLIST_REPAIR_SUGGESTIONS_SQL = f"""WITH accounts AS (
  SELECT account_sid, COUNT(*) AS messages FROM message_log GROUP BY ALL),
unmatched AS (SELECT DISTINCT id FROM account_allowlist WHERE id NOT IN (SELECT account_sid FROM accounts)),
near AS (
  SELECT id, account_sid, messages, levenshtein(lower(trim(id)), lower(trim(account_sid))) AS distance
  FROM unmatched CROSS JOIN accounts),
best AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance, messages DESC, account_sid) AS place
  FROM near WHERE distance <= {MOST_CHANGES}) t WHERE place = 1)
SELECT id, account_sid AS suggested_account, CAST(distance AS INTEGER) AS distance, messages,
       CASE WHEN account_sid IS NOT NULL THEN account_sid IN (SELECT id FROM account_allowlist) END AS already_listed
FROM unmatched LEFT JOIN best USING (id)"""


def _plain(name: str) -> Column:
    return F.translate(F.trim(name), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _pieces(text: str, length: str, shifts: str) -> str:
    """SQL: the three pieces that a text of some length has, read from ``text`` at each shift."""
    return f"""flatten(transform(sequence(0, 2), piece -> transform({shifts}, shift -> struct(
        {length} AS length, piece AS piece,
        substring({text}, greatest(piece * {length} div 3 + shift, 0) + 1,
                  (piece + 1) * {length} div 3 - piece * {length} div 3) AS text))))"""


def suggest_accounts(ids: DataFrame, messages: DataFrame) -> DataFrame:
    """Per unmatched ``id``: the nearest account within two inserted, deleted or replaced characters, if there is one.

    Outer spaces and the case of A-Z do not count. Ties go to the account with most messages, then to the smallest.
    """
    listed = ids.select("id").distinct()
    accounts = messages.groupBy("account_sid").agg(F.count("*").alias("messages"))
    unmatched = listed.join(accounts, listed["id"] == accounts["account_sid"], "left_anti").withColumn("plain_id", _plain("id"))
    known = accounts.withColumn("plain", _plain("account_sid"))

    own_pieces = F.expr(_pieces("plain_id", "length(plain_id)", "array(0)"))
    wanted = unmatched.select("id", "plain_id", F.explode(own_pieces).alias("key"))
    around = f"sequence(-{MOST_CHANGES}, {MOST_CHANGES})"
    lengths = f"transform({around}, more -> greatest(length(plain) + more, 0))"
    offered = known.withColumn("of_length", F.explode(F.array_distinct(F.expr(lengths))))
    pieces = F.expr(_pieces("plain", "of_length", around))
    offered = offered.select("account_sid", "messages", "plain", F.explode(F.array_distinct(pieces)).alias("key"))
    distance = F.levenshtein("plain_id", "plain", MOST_CHANGES)
    pairs = wanted.join(offered, "key").withColumn("distance", distance).where(F.col("distance") >= 0)
    order = F.struct("distance", -F.col("messages"), "account_sid")
    best = pairs.groupBy("id").agg(F.min_by(F.struct("account_sid", "distance", "messages"), order).alias("best"))
    best = best.select("id", F.col("best.account_sid").alias("suggested_account"), "best.distance", "best.messages")
    marks = listed.select(F.col("id").alias("suggested_account"), F.lit(True).alias("listed"))
    found = best.join(marks, "suggested_account", "left").withColumn("already_listed", F.coalesce("listed", F.lit(False)))
    return unmatched.select("id").join(found, "id", "left").select(
        "id", "suggested_account", "distance", "messages", "already_listed"
    )


def allowlist_repair_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggested accounts for all ids of the allow-list that match none."""
    messages, allowlist = load_inputs(spark, tables_dir)
    return suggest_accounts(allowlist, messages)
