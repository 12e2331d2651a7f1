"""Sessions and queueing delays per sender, computed without whole-sender tasks.

Both are ordered scans over one account's messages.  Run naively (a window per
account), one account holding a third of all rows would sort in one task.
Here each account's timeline is cut into fixed time chunks; every chunk is
processed in its own task, and only a small per-chunk summary crosses chunk
boundaries.

Queueing uses the closed form of the capped-sender recurrence
``s_i = max(t_i, s_(i-1) + 1/C)``:  ``s_i = i/C + max_(j<=i) (t_j - j/C)``,
a running maximum.  Times are integer microseconds scaled by ``C`` so that
every step is exact integer arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000
# Length of the time chunks an account's timeline is cut into.
DEFAULT_CHUNK_SECONDS = 900
# Offsets are counted from this instant so that scaled times stay small.
EPOCH = "2000-01-01 00:00:00"


def micros(ts="date_created") -> Column:
    """Whole microseconds since ``EPOCH`` of a wall-clock timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), t)


def _chunk(us: str, chunk_seconds: int) -> Column:
    return F.floor(F.col(us) / F.lit(chunk_seconds * MICROS)).cast("long")


def with_chunk(rows: DataFrame, us: str = "us", chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``_chunk``, the time chunk that a row lies in."""
    return rows.withColumn("_chunk", _chunk(us, chunk_seconds))


def sessions(
    rows: DataFrame,
    keys: Sequence[str],
    gap_seconds: float,
    us: str = "us",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Maximal runs per key in which each row follows the previous within the gap.

    Returns ``keys`` + ``start_us``, ``end_us``, ``messages``.  Sessions may span
    any number of chunks: only each chunk's first and last local session can
    touch a neighbour, and those few rows are merged in a second, small pass.
    """
    gap = int(round(gap_seconds * MICROS))
    keys = list(keys)
    r = rows.select(*keys, us).withColumn("_chunk", _chunk(us, chunk_seconds))
    w = Window.partitionBy(*keys, "_chunk").orderBy(us)
    brk = F.when(F.lag(us).over(w).isNull() | ((F.col(us) - F.lag(us).over(w)) > gap), 1).otherwise(0)
    r = r.withColumn("_brk", brk).withColumn("_sid", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    local = r.groupBy(*keys, "_chunk", "_sid").agg(
        F.min(us).alias("start_us"), F.max(us).alias("end_us"), F.count(F.lit(1)).alias("messages")
    )
    last = F.max("_sid").over(Window.partitionBy(*keys, "_chunk"))
    local = local.withColumn("_edge", (F.col("_sid") == 1) | (F.col("_sid") == last))
    interior = local.where(~F.col("_edge")).select(*keys, "start_us", "end_us", "messages")
    edges = local.where(F.col("_edge"))
    we = Window.partitionBy(*keys).orderBy("start_us", "_chunk")
    prev_end = F.lag("end_us").over(we)
    edges = edges.withColumn("_new", F.when(prev_end.isNull() | ((F.col("start_us") - prev_end) > gap), 1).otherwise(0))
    edges = edges.withColumn("_g", F.sum("_new").over(we.rowsBetween(Window.unboundedPreceding, 0)))
    merged = edges.groupBy(*keys, "_g").agg(
        F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"), F.sum("messages").alias("messages")
    )
    return interior.unionByName(merged.drop("_g"))


def queue_delays(
    rows: DataFrame,
    keys: Sequence[str],
    cap: str | Sequence[str] = "cap",
    us: str = "us",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Add ``delay_scaled``: queueing delay in microseconds times the cap.

    Per key in time order, message i leaves at ``max(t_i, s_(i-1) + 1/cap)``.
    Ties may take any order; the multiset of delays does not depend on it.
    With a list of cap columns, each gets its own ``delay_<column>``, and the
    rows are still shuffled and sorted once.  A NULL cap gives a NULL delay.
    """
    keys = list(keys)
    names = {cap: "delay_scaled"} if isinstance(cap, str) else {c: f"delay_{c}" for c in cap}
    step = F.lit(MICROS).cast("long")
    r = rows if "_chunk" in rows.columns else with_chunk(rows, us, chunk_seconds)
    w = Window.partitionBy(*keys, "_chunk").orderBy(us)
    r = r.withColumn("_li", (F.row_number().over(w) - 1).cast("long"))
    time = {c: F.col(us) * F.col(c).cast("long") for c in names}
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    r = r.withColumns({f"_lp_{c}": F.max(time[c] - F.col("_li") * step).over(upto) for c in names})
    summary = r.groupBy(*keys, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), *[F.max(f"_lp_{c}").alias(f"_cm_{c}") for c in names]
    )
    ws = Window.partitionBy(*keys).orderBy("_chunk")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long"))
    earlier = [F.max(F.col(f"_cm_{c}") - F.col("_off") * step).over(before).alias(f"_pb_{c}") for c in names]
    joined = r.join(summary.select(*keys, "_chunk", "_off", *earlier), keys + ["_chunk"])
    place = (F.col("_off") + F.col("_li")) * step

    def delay(c: str) -> Column:
        return F.greatest(F.col(f"_pb_{c}"), F.col(f"_lp_{c}") - F.col("_off") * step) + place - time[c]

    helpers = [f"{kind}_{c}" for kind in ("_lp", "_pb") for c in names]
    return joined.withColumns({name: delay(c) for c, name in names.items()}).drop("_chunk", "_li", "_off", *helpers)
