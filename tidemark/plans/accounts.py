"""Per-account traffic: daily peaks, who sends at the peak, bursts, and capped queues.

A handful of accounts send most traffic (one about a tenth of all rows), so
nothing here groups a whole account into one task: counts aggregate map-side
first, and ordered scans run per time chunk (see ``operators.queueing``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.labels import is_outbound
from tidemark.functions.timeparts import bucket_start, event_day
from tidemark.operators.buckets import explode_widths
from tidemark.operators.queueing import EPOCH, MICROS, micros, queue_delays, sessions, with_chunk
from tidemark.plans import sqltext
from tidemark.plans.steps import default_selection, messages

MINUTE = 60
TOP_ACCOUNTS = 5
BURST_GAP_SECONDS = 10
BURST_MIN_MESSAGES = 50
DEFAULT_CAP = 10
DELAY_LIMIT_SECONDS = 60
MAX_CAP = 1000
# Caps tried per account in each pass of the search for the smallest cap.
CAPS_PER_PASS = 10

_SEL = sqltext.selection("2026-10-05", "2026-10-20", "2026-10-23", allowlist=False)
_MIN = sqltext.bucket_start("60")


PEAK_BY_ACCOUNT_SQL = f"""WITH sel AS ({_SEL}),
b AS (SELECT account_sid, CAST(date_created AS DATE) AS date, {_MIN} AS w, COUNT(*) AS n FROM sel GROUP BY ALL)
SELECT account_sid, date, CAST(SUM(n) AS BIGINT) AS messages, MAX(n) / 60.0 AS peak_mps
FROM b GROUP BY account_sid, date"""


def peak_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's daily message count and peak one-minute rate."""
    rows = default_selection(spark, tables_dir).select(
        "account_sid", event_day().alias("date"), bucket_start("date_created", MINUTE).alias("w")
    )
    per_minute = rows.groupBy("account_sid", "date", "w").agg(F.count(F.lit(1)).alias("n"))
    return per_minute.groupBy("account_sid", "date").agg(
        F.sum("n").alias("messages"), (F.max("n") / F.lit(float(MINUTE))).alias("peak_mps")
    )


TOP_ACCOUNTS_AT_PEAK_SQL = f"""WITH sel AS ({_SEL} AND (flags & 1) = 0),
a AS (SELECT CAST(date_created AS DATE) AS date, {_MIN} AS w_minute, account_sid, COUNT(*) AS n
      FROM sel GROUP BY ALL),
b AS (SELECT date, w_minute, SUM(n) AS total FROM a GROUP BY ALL),
p AS (SELECT date, w_minute, total FROM (
        SELECT *, row_number() OVER (PARTITION BY date ORDER BY total DESC, w_minute) AS rk FROM b) t WHERE rk = 1),
r AS (SELECT a.date, a.w_minute, p.total, a.account_sid, a.n,
             row_number() OVER (PARTITION BY a.date ORDER BY a.n DESC, a.account_sid) AS rk
      FROM a JOIN p ON a.date = p.date AND a.w_minute = p.w_minute)
SELECT date, CAST(rk AS INTEGER) AS rank, w_minute, CAST(total AS BIGINT) AS bucket_messages,
       account_sid, CAST(n AS BIGINT) AS messages
FROM r WHERE rk <= 5"""


def top_accounts_at_peak(spark: SparkSession, tables_dir: str, top: int = TOP_ACCOUNTS) -> DataFrame:
    """Per day, the busiest outbound minute and the accounts sending most in it.

    Peak minutes are one row per day; adaptive execution measures them after
    their aggregation and broadcasts them to the per-account minute counts
    (a sort-merge join otherwise).  The per-day ranking keeps only ``top`` rows,
    which Spark pre-limits in each task before the shuffle.
    """
    rows = default_selection(spark, tables_dir).where(is_outbound())
    rows = rows.select(
        event_day().alias("date"), bucket_start("date_created", MINUTE).alias("w_minute"), "account_sid"
    )
    per_account = rows.groupBy("date", "w_minute", "account_sid").agg(F.count(F.lit(1)).alias("messages"))
    per_minute = per_account.groupBy("date", "w_minute").agg(F.sum("messages").alias("total"))
    peaks = per_minute.groupBy("date").agg(
        F.min_by("w_minute", F.struct(-F.col("total"), F.col("w_minute"))).alias("w_minute"),
        F.max("total").alias("bucket_messages"),
    )
    at_peak = per_account.join(peaks, ["date", "w_minute"])
    rank = F.row_number().over(Window.partitionBy("date").orderBy(F.col("messages").desc(), F.col("account_sid")))
    ranked = at_peak.withColumn("rank", rank.cast("int")).where(F.col("rank") <= top)
    return ranked.select("date", "rank", "w_minute", "bucket_messages", "account_sid", "messages")


def outbound_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(account_sid, date_created, us) of every outbound row with an event time."""
    rows = messages(spark, tables_dir).where(F.col("date_created").isNotNull() & is_outbound())
    return rows.select("account_sid", "date_created", micros().alias("us"))


BURST_SESSIONS_SQL = """WITH t AS (SELECT account_sid, date_created FROM message_log
                  WHERE date_created IS NOT NULL AND (flags & 1) = 0),
g AS (SELECT *, CASE WHEN lag(date_created) OVER w IS NULL
                       OR date_created - lag(date_created) OVER w > INTERVAL 10 SECOND THEN 1 ELSE 0 END AS brk
      FROM t WINDOW w AS (PARTITION BY account_sid ORDER BY date_created)),
s AS (SELECT *, SUM(brk) OVER (PARTITION BY account_sid ORDER BY date_created
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT account_sid, MIN(date_created) AS session_start, MAX(date_created) AS session_end,
       CAST(COUNT(*) AS BIGINT) AS messages,
       (epoch_us(MAX(date_created)) - epoch_us(MIN(date_created))) / 1e6 AS duration_seconds
FROM s GROUP BY account_sid, sid HAVING COUNT(*) >= 50"""


def burst_sessions(
    spark: SparkSession,
    tables_dir: str,
    gap_seconds: float = BURST_GAP_SECONDS,
    min_messages: int = BURST_MIN_MESSAGES,
) -> DataFrame:
    """Runs of an account's outbound messages with gaps of at most ``gap_seconds``."""
    found = sessions(outbound_times(spark, tables_dir), ["account_sid"], gap_seconds)
    found = found.where(F.col("messages") >= min_messages)
    base = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz")
    return found.select(
        "account_sid",
        F.timestamp_add("MICROSECOND", F.col("start_us"), base).alias("session_start"),
        F.timestamp_add("MICROSECOND", F.col("end_us"), base).alias("session_end"),
        "messages",
        ((F.col("end_us") - F.col("start_us")) / F.lit(float(MICROS))).alias("duration_seconds"),
    )


QUEUE_BACKLOG_UNDER_CAP_SQL = """WITH t AS (
  SELECT account_sid, CAST(date_created AS DATE) AS date,
         (epoch_us(date_created) - epoch_us(TIMESTAMP '2000-01-01 00:00:00')) * 10 AS tt,
         row_number() OVER (PARTITION BY account_sid ORDER BY date_created) - 1 AS i
  FROM message_log WHERE date_created IS NOT NULL AND (flags & 1) = 0),
d AS (SELECT *, MAX(tt - i * 1000000) OVER (PARTITION BY account_sid ORDER BY i
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                + i * 1000000 - tt AS delay FROM t)
SELECT account_sid, date, CAST(COUNT(*) AS BIGINT) AS messages, MAX(delay) / 1e7 AS max_delay_seconds,
       CAST(COUNT(*) FILTER (WHERE delay > 600000000) AS BIGINT) AS delayed_over_60
FROM d GROUP BY account_sid, date"""


def queue_backlog_under_cap(spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP) -> DataFrame:
    """Per account and day: queueing delays if outbound sending were capped at ``cap``/s."""
    rows = outbound_times(spark, tables_dir).withColumn("cap", F.lit(cap))
    delays = queue_delays(rows, ["account_sid"])
    limit = DELAY_LIMIT_SECONDS * MICROS * cap
    return delays.groupBy("account_sid", event_day().alias("date")).agg(
        F.count(F.lit(1)).alias("messages"),
        (F.max("delay_scaled") / F.lit(float(MICROS * cap))).alias("max_delay_seconds"),
        F.count(F.when(F.col("delay_scaled") > limit, 1)).alias("delayed_over_60"),
    )


CAPPED_WIDTHS = (3, 4, 5)

PEAKS_UNDER_ACCOUNT_CAP_SQL = f"""WITH t AS (
  SELECT account_sid, (epoch_us(date_created) - epoch_us(TIMESTAMP '2000-01-01 00:00:00')) * 10 AS tt,
         row_number() OVER (PARTITION BY account_sid ORDER BY date_created) - 1 AS i
  FROM message_log WHERE date_created IS NOT NULL AND (flags & 1) = 0),
d AS (SELECT tt // 10000000 AS created, (i * 1000000 + MAX(tt - i * 1000000) OVER (
        PARTITION BY account_sid ORDER BY i ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) // 10000000 AS sent FROM t),
e AS (SELECT created AS s, 1 AS a, 0 AS b FROM d UNION ALL SELECT sent, 0, 1 FROM d),
g AS (SELECT DATE '2000-01-01' + CAST(s // 86400 AS INTEGER) AS date, m_window, (s % 86400) // m_window AS bucket,
             SUM(a) AS a, SUM(b) AS b FROM e CROSS JOIN {sqltext.widths_table(CAPPED_WIDTHS)} GROUP BY ALL)
SELECT date, CAST(m_window AS INTEGER) AS m_window, CAST(MAX(a) AS DOUBLE) / m_window AS peak_mps,
       CAST(MAX(b) AS DOUBLE) / m_window AS capped_peak_mps
FROM g GROUP BY date, m_window"""


def peaks_under_account_cap(
    spark: SparkSession, tables_dir: str, cap: int = DEFAULT_CAP, widths: Sequence[int] = CAPPED_WIDTHS
) -> DataFrame:
    """The platform's daily outbound peaks as they were, and if every account were queued at ``cap``/s.

    Messages are counted per pair of seconds (created, sent) before they are copied for each width.
    """
    delays = queue_delays(outbound_times(spark, tables_dir).withColumn("cap", F.lit(cap)), ["account_sid"])

    def second(us: str) -> F.Column:
        return F.expr(f"({us} - pmod({us}, {MICROS})) div {MICROS}")

    sent = delays.withColumn("sent_us", F.expr("us + delay_scaled div cap"))
    counted = sent.groupBy(second("us").alias("created"), second("sent_us").alias("sent")).agg(
        F.count(F.lit(1)).alias("n")
    )
    nothing = F.lit(0).cast("long")
    times = F.array(
        F.struct(F.col("created").alias("s"), F.col("n").alias("made"), nothing.alias("left")),
        F.struct(F.col("sent").alias("s"), nothing.alias("made"), F.col("n").alias("left")),
    )
    seconds = counted.select(F.inline(times)).groupBy("s").agg(F.sum("made").alias("made"), F.sum("left").alias("left"))
    day = F.expr("(s - pmod(s, 86400)) div 86400").cast("int")
    buckets = (
        explode_widths(seconds, widths)
        .groupBy(
            F.date_add(F.lit(EPOCH[:10]).cast("date"), day).alias("date"),
            "m_window",
            F.expr("pmod(s, 86400) div m_window").alias("bucket"),
        )
        .agg(F.sum("made").alias("made"), F.sum("left").alias("left"))
    )
    return buckets.groupBy("date", "m_window").agg(
        (F.max("made") / F.col("m_window")).alias("peak_mps"), (F.max("left") / F.col("m_window")).alias("capped_peak_mps")
    )


def _tried_caps(rows: DataFrame, candidates: DataFrame, count: int, limit_seconds: int) -> DataFrame:
    """Per account, the largest of its candidate ``caps`` that fails and the smallest that keeps the limit."""
    # Caps meet messages by account and time chunk, so one account's messages spread over many tasks.
    # They are columns, not copies of the messages.
    names = [f"cap_{i}" for i in range(count)]
    columns = candidates.select("account_sid", *[F.get("caps", F.lit(i)).alias(name) for i, name in enumerate(names)])
    chunked = with_chunk(rows)
    per_chunk = chunked.select("account_sid", "_chunk").distinct().join(columns, "account_sid")
    delays = queue_delays(chunked.join(per_chunk, ["account_sid", "_chunk"]), ["account_sid"], names)
    worst = delays.groupBy("account_sid").agg(*[F.max(name).alias(name) for name in [*names, *(f"delay_{n}" for n in names)]])
    tried = F.array(*[F.struct(F.col(n).alias("cap"), F.col(f"delay_{n}").alias("worst")) for n in names])

    def fits(one: F.Column) -> F.Column:
        return one["worst"] <= one["cap"].cast("long") * (limit_seconds * MICROS)

    return worst.select(
        "account_sid",
        F.array_max(F.filter(tried, lambda one: ~fits(one)))["cap"].alias("fail"),
        F.array_min(F.filter(tried, fits))["cap"].alias("pass"),
    )


def min_rate_cap_search(
    spark: SparkSession,
    tables_dir: str,
    limit_seconds: int = DELAY_LIMIT_SECONDS,
    max_cap: int = MAX_CAP,
    per_pass: int = CAPS_PER_PASS,
) -> DataFrame:
    """Per account, the smallest whole cap in 1..``max_cap`` keeping every delay within the limit.

    Delay only falls as the cap rises, so each account keeps a bracket
    (largest failing cap, smallest passing cap) and every pass tries up to
    ``per_pass`` caps spread over all open brackets at once, shrinking them
    about ``per_pass``-fold.  Brackets are a small per-account table, written
    to the shared checkpoint folder after each pass to keep the plan short.
    """
    rows = outbound_times(spark, tables_dir).select("account_sid", "us")
    counts = rows.groupBy("account_sid").agg(F.count(F.lit(1)).alias("messages"))
    # lo: a cap known to fail (0 = none tried); hi: a cap known to pass (max_cap + 1 = none).
    # Even if all of an account's messages came at once, this cap would send them within the limit.
    enough = F.greatest(F.lit(1), F.ceil((F.col("messages") - 1) / F.lit(limit_seconds))) if limit_seconds else F.lit(None)
    state = counts.select(
        "account_sid", F.lit(0).alias("lo"), F.least(F.lit(max_cap + 1), enough).cast("int").alias("hi")
    ).checkpoint()
    while True:
        open_ = state.where(F.col("hi") - F.col("lo") > 1)
        if open_.isEmpty():
            break
        span = F.col("hi") - F.col("lo") - 1
        picks = F.array_distinct(
            F.transform(
                F.sequence(F.lit(1), F.least(span, F.lit(per_pass))),
                lambda k: F.col("lo") + F.ceil(k * span / F.least(span, F.lit(per_pass))).cast("int"),
            )
        )
        moved = _tried_caps(rows, open_.select("account_sid", picks.alias("caps")), per_pass, limit_seconds)
        state = (
            state.join(moved, "account_sid", "left")
            .select(
                "account_sid",
                F.greatest("lo", F.coalesce("fail", F.lit(0))).alias("lo"),
                F.least("hi", F.coalesce("pass", F.lit(max_cap + 1))).alias("hi"),
            )
            .checkpoint()
        )
    return counts.join(state, "account_sid").select(
        "account_sid",
        "messages",
        F.when(F.col("hi") <= max_cap, F.col("hi")).cast("int").alias("min_cap"),
    )


def _min_cap_sql(max_cap: int = MAX_CAP) -> str:
    return f"""WITH t AS (
  SELECT account_sid, epoch_us(date_created) - epoch_us(TIMESTAMP '2000-01-01 00:00:00') AS us,
         row_number() OVER (PARTITION BY account_sid ORDER BY date_created) - 1 AS i
  FROM message_log WHERE date_created IS NOT NULL AND (flags & 1) = 0),
c AS (SELECT t.*, cap FROM t CROSS JOIN range(1, {max_cap + 1}) AS r(cap)),
d AS (SELECT account_sid, cap,
             MAX(us * cap - i * 1000000) OVER (PARTITION BY account_sid, cap ORDER BY i
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + i * 1000000 - us * cap AS delay FROM c),
w AS (SELECT account_sid, cap, MAX(delay) <= cap * 60000000 AS ok FROM d GROUP BY account_sid, cap),
n AS (SELECT account_sid, COUNT(*) AS messages FROM t GROUP BY ALL)
SELECT n.account_sid, CAST(n.messages AS BIGINT) AS messages,
       CAST((SELECT MIN(cap) FROM w WHERE w.account_sid = n.account_sid AND ok) AS INTEGER) AS min_cap
FROM n"""


MIN_RATE_CAP_SEARCH_SQL = _min_cap_sql()
