"""The trie of conversation prefixes: what training on every shared beginning only once would save.

Conversations are dealt into shards. A shard follows each of its conversations turn by turn and so enumerates the
digests of their prefixes. What a prefix has in all shards is totalled by its digest, and every shard that holds the
prefix gets the totals back. A minimal perfect hash then gives each of a shard's prefixes a slot in flat arrays, and
the shard adds values up from the deepest prefixes to the root through an array of parent slots. A prefix counts in
one shard only, that of its smallest conversation, so the sums over all shards are whole.

No step gathers the conversations under a prefix: a beginning that all of them share is one row per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.perfect_hash import PerfectHash
from tidemark.llm.texts import settle, small_batches
from tidemark.llm.words import mix

TURNS_IN_A_SHARD = 1_000_000
#: The ids that end at a prefix travel to it in pieces of neighbouring ids.
IDS_IN_A_PIECE = 50_000
_PREFIX = ["shard", "conv_id", "depth", "high", "low", "parent_high", "parent_low", "n_bytes", "ends"]
_KNOWN = ["high", "low", "conv_id", "depth", "parent_conv_id", "n_convs"]
_SUMS = ["n_children", "n_leaves", "saved_tokens"]
_ROOT, _ABOVE_ROOT = (0x243F6A88, 0x85A308D3), (0, 0)
_BITS = (1 << 64) - 1


def _longs(names: list[str]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _next_digest(digest: int, turn: int) -> int:
    mixed = (digest ^ digest >> 29) * 0xBF58476D1CE4E5B9 + turn * 0x94D049BB133111EB + 1
    return (mixed & _BITS) - (1 << 63)


def _prefixes(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All prefixes of conversations whose rows arrive in order, the root first.

    The latest prefix waits for the next row, which shows whether its conversation ends there.
    """
    latest = None
    for batch in stream:
        rows = []
        columns = (column.to_pylist() for column in batch.columns)
        for shard, conversation, is_turn, high, low, n_bytes in zip(*columns, strict=True):
            if latest is None or conversation != latest[1]:
                if latest:
                    rows.append((*latest, True))
                latest = (shard, conversation, 0, *_ROOT, *_ABOVE_ROOT, 0)
            if is_turn:
                rows.append((*latest, False))
                depth, *digest = latest[2:5]
                deeper = map(_next_digest, digest, (high, low))
                latest = (shard, conversation, depth + 1, *deeper, *digest, n_bytes)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], _PREFIX)
    if latest:
        yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*latest, True)], _PREFIX)


def _node_table(high: np.ndarray, low: np.ndarray) -> tuple[PerfectHash, int]:
    """A perfect hash over the digests, and the factor for their lower half that keeps all keys apart."""
    for factor in range(64):
        keys = _keys(high, low, factor)
        if len(np.unique(keys)) == len(keys):
            return PerfectHash.of(keys), factor
    raise ValueError("prefixes repeat")


def _keys(high: np.ndarray, low: np.ndarray, factor: int) -> np.ndarray:
    return mix(high.view(np.uint64) + low.view(np.uint64) * np.uint64(factor))


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Subtree sums of one shard's prefixes, each counted where its smallest conversation is."""
    columns = {name: rows[name].to_numpy() for name in rows.columns}
    table, factor = _node_table(columns["high"], columns["low"])
    slots = table.slots(_keys(columns["high"], columns["low"], factor))
    node = {name: np.empty_like(values) for name, values in columns.items()}
    for name, values in columns.items():
        node[name][slots] = values
    parent = table.slots(_keys(node["parent_high"], node["parent_low"], factor))
    below_root = node["depth"] > 0
    if (node["high"][parent] != node["parent_high"])[below_root].any():
        raise ValueError("a prefix lacks its parent")

    own = node["own_first"] == node["conv_id"]
    sums = {
        "n_children": np.zeros(len(own), np.int64),
        "n_leaves": (own & (node["n_ends"] == node["n_convs"])).astype(np.int64),
        "saved_tokens": np.where(own, (node["n_convs"] - 1) * node["n_bytes"], 0),
    }
    np.add.at(sums["n_children"], parent[own & below_root], 1)
    by_depth = np.argsort(node["depth"], kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(node["depth"][by_depth])) + 1)
    for level in reversed(levels[1:]):
        for name in ("n_leaves", "saved_tokens"):
            np.add.at(sums[name], parent[level], sums[name][level])
    node["parent_conv_id"] = node["conv_id"][parent]
    return pd.DataFrame({**{name: node[name] for name in _KNOWN}, **sums})


def _digests_of_ids(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined pieces of each prefix, which arrive in order."""
    at, digest = None, None
    for batch in stream:
        found = []
        for high, low, piece in zip(*(batch.column(name).to_pylist() for name in ("high", "low", "ids")), strict=True):
            if (high, low) == at:
                digest.update(b",")
            else:
                if at:
                    found.append((*at, digest.hexdigest()))
                at, digest = (high, low), sha256()
            digest.update(piece.encode())
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found, strict=True)], ["high", "low", "ends_sha256"])
    if at:
        yield pa.RecordBatch.from_pydict({"high": [at[0]], "low": [at[1]], "ends_sha256": [digest.hexdigest()]})


def _ends(prefixes: DataFrame) -> DataFrame:
    piece = F.expr(f"conv_id div {IDS_IN_A_PIECE}").alias("piece")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda one: one.cast("string"))
    pieces = prefixes.where("ends").groupBy("high", "low", piece).agg(F.array_join(ids, ",").alias("ids"))
    ordered = pieces.repartition("high", "low").sortWithinPartitions("high", "low", "piece")
    return ordered.mapInArrow(_digests_of_ids, "high bigint, low bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each different sequence of first turns, from the root, which has none.

    `turns` has `conv_id`, `turn`, `role` and `text`. Turns follow their number, null first; those with one number
    follow hashes of their content. Null roles and texts are empty. Rows without a `conv_id` are left out, and rows
    that repeat are further turns. `ids` may name, as `conv_id`, conversations that have no turns. Without any
    conversation there are no rows.

    Returns `conv_id`, the smallest conversation that starts with the sequence, which names the node together with its
    `depth`; `parent_conv_id`; `n_convs`, the conversations that start with it; `n_children`; `n_leaves`, the nodes
    without children in its subtree; `saved_tokens`, the bytes of text that its subtree would save if every node's
    last turn were stored once; and `ends_sha256`, a digest of the ids of the conversations that end there.
    """
    spark = turns.sparkSession
    small_batches(spark)
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.lit(True).alias("is_turn"),
        "turn",
        F.xxhash64(role, text).alias("turn_high"),
        F.xxhash64(F.lit(1), text, role).alias("turn_low"),
        F.octet_length(text).cast("long").alias("n_bytes"),
    )
    if ids is not None:
        turnless = ids.select(F.col("conv_id").cast("long"), F.lit(False).alias("is_turn"))
        rows = rows.unionByName(turnless, allowMissingColumns=True)
    rows = settle(rows.where(F.col("conv_id").isNotNull()))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows.count() // TURNS_IN_A_SHARD + 1)

    order = ("shard", "conv_id", "is_turn", F.asc_nulls_first("turn"), "turn_high", "turn_low")
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("conv_id"), F.lit(shards)).cast("int"))
    dealt = dealt.repartition("shard").sortWithinPartitions(*order)
    followed = dealt.select("shard", "conv_id", "is_turn", "turn_high", "turn_low", "n_bytes")
    prefixes = settle(followed.mapInArrow(_prefixes, f"{_longs(_PREFIX[:-1])}, ends boolean"))

    in_shards = prefixes.groupBy("shard", "high", "low").agg(
        *(F.min(name).alias(name) for name in ("depth", "parent_high", "parent_low", "n_bytes")),
        F.min("conv_id").alias("own_first"),
        F.count("*").alias("convs"),
        F.count_if("ends").alias("ends"),
    )
    everywhere = Window.partitionBy("high", "low")
    totalled = in_shards.select(
        "shard", "high", "low", "depth", "parent_high", "parent_low", "n_bytes", "own_first",
        F.min("own_first").over(everywhere).alias("conv_id"),
        F.sum("convs").over(everywhere).alias("n_convs"),
        F.sum("ends").over(everywhere).alias("n_ends"),
    )
    sums = totalled.groupBy("shard").applyInPandas(lambda rows: _add_up(rows), _longs(_KNOWN + _SUMS))
    nodes = sums.unionByName(_ends(prefixes), allowMissingColumns=True).groupBy("high", "low").agg(
        *(F.max(name).alias(name) for name in _KNOWN[2:]),
        *(F.sum(name).alias(name) for name in _SUMS),
        F.coalesce(F.max("ends_sha256"), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
    parent = F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id")
    return nodes.select("conv_id", "depth", parent, "n_convs", *_SUMS, "ends_sha256")
