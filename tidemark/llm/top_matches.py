"""Exact nearest vectors by inner product, in three phases with one uniform threshold.

Each vector is cut into a head and a tail. A block of candidates ranks itself for every query by the heads' part of the
score: these are the local score lists.

1. The first entries of the lists, scored in full, give every query a safe cutoff: its k-th best score so far.
2. The cutoff is sent to all blocks. The tails add at most the product of their lengths to a score, so the entries whose
   part and that product together reach the cutoff suffice.
3. Their scores are resolved exactly. Those that reach the cutoff compete for the first k places.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import settle

BLOCK_VECTORS = 4096
QUERY_VECTORS = 512
#: The head is this share of a vector.
HEAD_SHARE = 0.5
_EXACT = 2.0**53


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack([np.frombuffer(vector, np.float64) for vector in vectors])


def _part(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products; with Python's integers where doubles would not be exact."""
    largest = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if largest < _EXACT:
        return queries @ candidates.T
    exact = np.array([[int(x) for x in row] for row in queries], object)
    return exact @ np.array([[int(x) for x in row] for row in candidates], object).T


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores, the smaller id first among equals."""
    if len(scores) > 4 * count:
        floor = np.partition(scores, len(scores) - count)[len(scores) - count]
        kept = np.flatnonzero(scores >= floor)
        return kept[np.lexsort((ids[kept], -scores[kept]))][:count]
    return np.lexsort((ids, -scores))[:count]


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _within_reach(part: np.ndarray, most_added: np.ndarray, cutoff: float) -> np.ndarray:
    """Places of candidates whose score can reach the cutoff, with room for rounding."""
    part = part.astype(np.float64)
    return np.flatnonzero(part + most_added + 1e-9 * (np.abs(part) + most_added) >= cutoff)


def _compare(rows: pd.DataFrame, count: int) -> pd.DataFrame:
    """Scores between one block of candidates and one party of queries; with cutoffs, only those that reach them."""
    asks = rows["asks"].to_numpy()
    queries, candidates = rows[asks], rows[~asks]
    found = {"query": [], "id": [], "score": []}
    if len(queries) and len(candidates):
        asked, held = _matrix(queries["vector"]), _matrix(candidates["vector"])
        head = max(1, int(asked.shape[1] * HEAD_SHARE))
        parts = _part(asked[:, :head], held[:, :head])
        tails, held_tails = asked[:, head:], held[:, head:]
        tail_lengths, held_lengths = _lengths(tails), _lengths(held_tails)
        ids = candidates["id"].to_numpy()
        for place, (query, cutoff) in enumerate(zip(queries["id"], queries["cutoff"], strict=True)):
            part = parts[place]
            if np.isnan(cutoff):
                entries = _best(ids, part, count + 1)
            else:
                entries = _within_reach(part, tail_lengths[place] * held_lengths, cutoff)
            entries = entries[ids[entries] != query]
            scores = part[entries] + _part(tails[place : place + 1], held_tails[entries])[0]
            if not np.isnan(cutoff):
                entries, scores = entries[scores >= cutoff], scores[scores >= cutoff]
            best = _best(ids[entries], scores, count) if len(entries) else []
            found["query"] += [query] * len(best)
            found["id"] += ids[entries][best].tolist() if len(best) else []
            found["score"] += [int(score) for score in scores[best]] if len(best) else []
    return pd.DataFrame(found).astype("int64")


def top_matches(vectors: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """Each query's `count` candidates with the highest inner products, the smaller id first among equals.

    Both tables have an integer `id` and a `vector` of whole numbers as doubles, never null. A candidate with the
    query's id is the query itself and left out; so are vectors of another length. Empty vectors take no part. Returns `query`, `rank` from 1,
    `id` and `score`; fewer rows where there are fewer candidates.
    """

    @F.pandas_udf("binary")
    def packed(vector: pd.Series) -> pd.Series:
        return vector.map(lambda values: np.asarray(values, np.float64).tobytes())

    vectors, queries = vectors.where("size(vector) > 0"), queries.where("size(vector) > 0")
    held = settle(vectors.select("id", F.size("vector").alias("length"), packed("vector").alias("vector")))
    asked = settle(queries.select("id", F.size("vector").alias("length"), packed("vector").alias("vector")))
    blocks = max(1, -(-held.count() // BLOCK_VECTORS))
    parties = max(1, -(-asked.count() // QUERY_VECTORS))
    # Every party of queries meets every block of candidates once.
    hosts = held.select(
        "id", "length", "vector", F.lit(False).alias("asks"), F.lit(None).cast("double").alias("cutoff"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("long").alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(parties - 1))).alias("party"),
    )

    def scores(cutoffs: DataFrame) -> DataFrame:
        guests = cutoffs.select(
            "id", "length", "vector", F.lit(True).alias("asks"), "cutoff",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
            F.pmod(F.xxhash64("id"), F.lit(parties)).cast("int").alias("party"),
        )
        return (
            hosts.unionByName(guests)
            .groupBy("length", "block", "party")
            .applyInPandas(lambda rows: _compare(rows, count), "query bigint, id bigint, score bigint")
        )

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    heads = scores(asked.withColumn("cutoff", F.lit(None).cast("double")))
    known = heads.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == count)
    # A large score may round up as a double; the cutoff must not.
    below = F.col("score").cast("double") - F.abs(F.col("score").cast("double")) * 1e-15
    known = known.select(F.col("query").alias("id"), below.alias("cutoff"))
    lowest = F.coalesce("cutoff", F.lit(float("-inf")))
    resolved = scores(settle(asked.join(known, "id", "left").withColumn("cutoff", lowest)))
    ranked = resolved.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query", "rank", "id", "score")


def closest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by quantised inner product."""
    embeddings = spark.read.parquet(f"{tables}/embeddings.parquet").where("embedding is not null")
    whole = embeddings.select(
        F.col("vec_id").alias("id"),
        F.expr("transform(embedding, x -> floor(256 * cast(x AS double)) * 1d)").alias("vector"),
        F.expr("forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))").alias("valid"),
    ).where("valid and id is not null")
    found = top_matches(whole, whole.where("id % 50 = 0"), 5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
