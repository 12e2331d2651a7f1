"""A membership sketch of fixed size, to leave out values that cannot match before they are shuffled.

The sketch holds one bit per hash slot, so its size does not depend on the data. As it fills up it lets more
values pass, never fewer: an exact join must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 25
_BUCKET_BITS = 1 << 15


def broadcast_slots(values: DataFrame, hashed: Column, slots_in_all: int = SLOTS) -> Broadcast[np.ndarray]:
    """Broadcast the slots taken by a column of 64-bit hashes, as bits (4 MB; `slots_in_all` is a power of two)."""
    place = hashed.bitwiseAND(F.lit(slots_in_all - 1)) + 1
    filled = (
        values.where(hashed.isNotNull())
        .groupBy(F.bitmap_bucket_number(place).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    )
    slots = np.zeros((slots_in_all // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for bucket, bits in filled.collect():
        slots[bucket - 1] = np.frombuffer(bits, np.uint8)
    return values.sparkSession.sparkContext.broadcast(slots.ravel())


def may_hold(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes may be among the sketched ones."""
    place = hashes.astype(np.int64) & (8 * len(slots) - 1)
    return (slots[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
