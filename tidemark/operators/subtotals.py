"""All eight subtotal levels over channel, sender type and provider in one pass.

All rows of a bucket are brought into one partition first.  They are copied
once per level there and summed in place, so the eight copies are never
shuffled.  This runs on bucket totals, not on messages.  Copies carry their
level, because a NULL provider is a real group:
level = 4 (channel rolled up) + 2 (sender type) + 1 (provider).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.labels import SUBTOTAL_LABEL, SUBTOTAL_PROVIDER
from tidemark.schema import DIMENSIONS, TOTAL_COLUMNS

CHANNEL_BIT, SENDER_BIT, PROVIDER_BIT = 4, 2, 1
# Bucket totals per partition where their number is known; each becomes up to eight sums.
ROWS_PER_PARTITION = 150_000

# Level of each single-level subtotal, by the dimensions it rolls up.
LEVELS = {
    "detail": 0,
    "provider": PROVIDER_BIT,
    "sender": SENDER_BIT,
    "sender_provider": SENDER_BIT | PROVIDER_BIT,
    "channel": CHANNEL_BIT,
    "channel_provider": CHANNEL_BIT | PROVIDER_BIT,
    "channel_sender": CHANNEL_BIT | SENDER_BIT,
    "total": CHANNEL_BIT | SENDER_BIT | PROVIDER_BIT,
}


def subtotal_levels(
    totals: DataFrame,
    fixed_keys: Sequence[str],
    measures: Sequence[str] = TOTAL_COLUMNS,
    levels: Sequence[int] | None = None,
    placed: bool = False,
) -> DataFrame:
    """Sum ``measures`` at each requested level (default all eight).

    ``fixed_keys`` hold the bucket start ``w_minute``.  With ``placed``, ``totals`` are already partitioned by it.

    Rolled-up labels read ``ALL`` (provider -99).  At level 0 a NULL total stays
    NULL; at other levels NULL sums become 0.  A real label equal to ``ALL`` or
    -99 stays a separate row, told apart by ``level``.
    """
    wanted = sorted(set(range(8) if levels is None else levels))
    near = totals if placed else totals.repartition("w_minute")
    copies = near.select(
        *fixed_keys, *DIMENSIONS, *measures, F.explode(F.array(*[F.lit(level) for level in wanted])).alias("level")
    )
    labels = {
        "channel_name": F.expr(
            f"CASE WHEN (level & {CHANNEL_BIT}) != 0 THEN '{SUBTOTAL_LABEL}' ELSE channel_name END"
        ),
        "phone_number_type": F.expr(
            f"CASE WHEN (level & {SENDER_BIT}) != 0 THEN '{SUBTOTAL_LABEL}' ELSE phone_number_type END"
        ),
        "provider": F.expr(f"CASE WHEN (level & {PROVIDER_BIT}) != 0 THEN {SUBTOTAL_PROVIDER}L ELSE provider END"),
    }
    summed = copies.withColumns(labels).groupBy(*fixed_keys, *DIMENSIONS, "level")
    zeros = {m: F.expr(f"CASE WHEN level = 0 THEN `{m}` ELSE coalesce(`{m}`, 0L) END") for m in measures}
    return summed.agg(*[F.expr(f"sum(`{m}`)").alias(m) for m in measures]).withColumns(zeros)


def summed_parts(parts: DataFrame, keys: Sequence[str], measures: Sequence[str] = TOTAL_COLUMNS) -> DataFrame:
    """Bucket totals stored in several parts as one row per group, partitioned by bucket start.

    Partitions grow in number with the parts, not in size. A total is NULL only if it is NULL in every part.
    """
    near = parts.repartition(partitions_for(parts.sparkSession, parts.count()), "w_minute")
    return near.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def partitions_for(spark: SparkSession, rows: int) -> int:
    """How many partitions keep the subtotals of ``rows`` bucket totals small in each task, however many there are."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_PARTITION))
