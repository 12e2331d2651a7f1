"""Daily peaks: each total's largest bucket value per day, divided by the width.

The four maxima are independent and may come from different buckets.  NULL
totals are ignored; a peak is NULL only when all of its buckets are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PEAK_OF = {
    "peak_tps": "segments",
    "peak_mps": "messages",
    "messaging_service_peak_tps": "messaging_service_segments",
    "messaging_service_peak_mps": "messaging_service_messages",
}


def daily_peaks(buckets: DataFrame, keys: Sequence[str], peak_of: dict[str, str] = PEAK_OF) -> DataFrame:
    """Group ``buckets`` by ``keys`` (which hold ``m_window`` but not the bucket start).

    Maxima are taken on integer totals and divided once, as doubles.
    """
    agg = buckets.groupBy(*keys).agg(*[F.max(src).alias(name) for name, src in peak_of.items()])
    return agg.withColumns({name: F.col(name) / F.col("m_window") for name in peak_of})


def earliest_peak_bucket(buckets: DataFrame, keys: Sequence[str], total: str = "messages", at: str = "w_minute"):
    """Largest ``total`` per group and the earliest bucket start reaching it (one pass)."""
    return buckets.groupBy(*keys).agg(
        F.max(total).alias(f"_max_{total}"),
        F.min_by(F.col(at), F.struct(-F.col(total), F.col(at))).alias(f"{at}_at_peak"),
    )
