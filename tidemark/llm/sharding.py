"""Deal documents into shards of nearly equal bytes by ranges of a hashed key.

A sample of keys, drawn with chances by size, gives splitters between ranges of about equal bytes. The ranges are
then measured exactly, and overfull ones are subdivided by splitters sampled inside them. There are many more ranges
than shards: dealt from the largest to the smallest, each to the shard with the fewest bytes so far, they even out.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import settle

SHARDS = 16
RANGES_PER_SHARD = 64
RANGE_ROWS = 200_000
_SEED = 20_240_229


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one more for its end; null has only the end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shard_key(id_column: Column, text: Column) -> Column:
    """A document's place in the shuffled order: the same in every run, whatever the partitioning."""
    return F.xxhash64(F.lit(_SEED), id_column, text)


def _sampled_keys(keyed: DataFrame, count: int, total: int) -> np.ndarray:
    """About `count` keys at most, drawn with chances by size; `total` is the size of all."""
    uniform = (F.pmod(F.xxhash64("key"), F.lit(1 << 52)) + 1) / F.lit(float((1 << 52) + 1))
    drawn = keyed.where(-F.log(uniform) < F.col("size") * F.lit(count / total)).select("key").distinct()
    return np.unique(np.array([row["key"] for row in drawn.collect()], np.int64))


def _range_of(splitters: np.ndarray, key: Column) -> Column:
    """Number of splitters at or below the key."""
    shared = SparkSession.active().sparkContext.broadcast(splitters)

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, keys.to_numpy(np.int64), side="right").astype(np.int32))

    return place(key)


def _measured(keyed: DataFrame, splitters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and rows of each range."""
    bytes_, rows = np.zeros(len(splitters) + 1, np.int64), np.zeros(len(splitters) + 1, np.int64)
    by_range = keyed.withColumn("range", _range_of(splitters, F.col("key"))).groupBy("range")
    for place, size, count in by_range.agg(F.sum("size"), F.count("*")).collect():
        bytes_[place], rows[place] = size, count
    return bytes_, rows


def _dealt(bytes_: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each range: the largest first, each to the shard with the fewest bytes so far."""
    shard_of = np.zeros(len(bytes_), np.int64)
    filled = [(0, shard) for shard in range(shards)]
    for place in np.argsort(-bytes_, kind="stable").tolist():
        size, shard_of[place] = filled[0]
        heapq.heapreplace(filled, (size + int(bytes_[place]), int(shard_of[place])))
    return shard_of


def balanced_ranges(keyed: DataFrame, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Splitters between ranges of keys, the shard of each range, and the rows in each.

    `keyed` has a `key` and a `size` above 0 for each record. Records with equal keys stay in one range.
    """
    count, total = keyed.agg(F.count("*"), F.sum("size")).first()
    if not count:
        return np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
    ranges = max(shards * RANGES_PER_SHARD, count // RANGE_ROWS)
    sampled = _sampled_keys(keyed, ranges * 8, total)
    splitters = sampled[:: max(1, len(sampled) // ranges)]
    while True:
        bytes_, rows = _measured(keyed, splitters)
        overfull = np.flatnonzero((bytes_ > 4 * total / ranges) & (rows > 1))
        finer = splitters
        if len(overfull):
            inside = keyed.where(_range_of(splitters, F.col("key")).isin(overfull.tolist()))
            finer = np.union1d(splitters, _sampled_keys(inside, 64 * len(overfull), int(bytes_[overfull].sum())))
        if len(finer) == len(splitters):
            return splitters, _dealt(bytes_, shards), rows
        splitters = finer


def with_shards(documents: DataFrame, shards: int = SHARDS, *, id_column: str = "doc_id", text_column: str = "text"):
    """All rows and columns of `documents` with a `shard` from 0; shards hold nearly equal bytes.

    Equal rows go to one shard. An empty table stays empty.
    """
    key = shard_key(F.col(id_column), F.col(text_column))
    keyed = settle(documents.select(key.alias("key"), text_size(F.col(text_column)).alias("size")))
    splitters, shard_of, _ = balanced_ranges(keyed, shards)
    return documents.withColumn("shard", F.element_at(_literal(shard_of), _range_of(splitters, key) + 1))


def _literal(values: np.ndarray) -> Column:
    return F.lit(values.astype(np.int32))


def shard_slots(
    documents: DataFrame, shards: int = SHARDS, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document's `size`, `text_crc32`, `shard` and `slot`: its place in the shard, counted from 0 without gaps.

    Null and empty texts count one byte. Rows that are equal in id and text stand side by side.
    """
    text = F.col(text_column)
    keyed = settle(
        documents.select(
            F.col(id_column).alias("id"),
            shard_key(F.col(id_column), text).alias("key"),
            text_size(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        )
    )
    splitters, shard_of, rows = balanced_ranges(keyed, shards)
    before = pd.Series(rows).groupby(shard_of).cumsum() - rows
    slots = pd.DataFrame({"range": np.arange(len(rows)), "shard": shard_of, "slots_before": before}).astype(
        {"range": "int32", "shard": "int32", "slots_before": "int64"}
    )
    offsets = documents.sparkSession.createDataFrame(slots, "range int, shard int, slots_before bigint")
    in_range = Window.partitionBy("range").orderBy("key", "id", "size")
    return (
        keyed.withColumn("range", _range_of(splitters, F.col("key")))
        .withColumn("place", F.row_number().over(in_range) - 1)
        .join(offsets, "range")
        .select(
            F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("slots_before") + F.col("place")).alias("slot")
        )
    )


def byte_balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in sixteen shards of nearly equal bytes."""
    dealt = shard_slots(spark.read.parquet(f"{tables}/documents.parquet"))
    return dealt.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
