"""Mix sources to target weights, with no source repeated beyond a limit.

Water-filling: every source's share of the wanted words follows its weight. Sources that this would take beyond
their limit stop there, sources that must be taken whole and are larger than their share keep their size, and the
rest is shared anew by weight until it fits. A source's target then is a number
of passes over it: whole passes take every document, the last, partial one takes a seeded selection. Documents are
selected in a seeded order until the next one is too large; from there on, those that still fit are added. Documents
that are a large part of the selection come first, so that smaller ones can fill what they leave.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.texts import settle, unused_name

WEIGHTS = (3, 1, 2)
#: The plan has one row for each source. It is broadcast up to this many.
BROADCAST_SOURCES = 1_000_000
#: Selection goes on until at most this share of a source's target is missing, or nothing more fits.
MISSING_SHARE = 0.002
#: Documents with more than this share of their source's selection are placed first.
LARGE_SHARE = 0.1
_SEED = 917
_DRAW_BITS = 48
_BIN_BITS = 12
_SELECTED = "array<struct<first: bigint, past: bigint, over: bigint, most: bigint>>"
_WORD = r"[^\x20\x09-\x0D]+"


def water_fill(sizes: np.ndarray, weights: np.ndarray, total: float, most: float, least: float = 0.0) -> np.ndarray:
    """Share `total` by weight so that each gets at least `least` and at most `most` times its size.

    With a `least`, none is filled beyond its weighted share of `total`, even if others cannot use up theirs.
    """
    limits, floors, targets = sizes * most, sizes * least, np.zeros(len(sizes))
    open_ = sizes > 0
    left = max(min(total, float(limits.sum())), float(floors.sum()))
    while open_.any():
        shares = left * weights / weights[open_].sum()
        full, short = open_ & (shares >= limits), open_ & (shares < floors)
        if not (full.any() or short.any()):
            targets[open_] = shares[open_]
            break
        # The side that is further off keeps its bound in the end, too; the other one may still come right.
        fixed, bounds = full, limits
        if (floors - shares)[short].sum() > (shares - limits)[full].sum():
            fixed, bounds = short, floors
        targets[fixed] = bounds[fixed]
        left -= bounds[fixed].sum()
        open_ &= ~fixed
    if least and sizes.any():
        targets = np.minimum(targets, np.maximum(total * weights / weights[sizes > 0].sum(), floors))
    return targets


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _draw(id_column: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(_SEED), id_column), F.lit(1 << _DRAW_BITS))


def with_copies(
    documents: DataFrame,
    *,
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    weights: tuple[float, ...] = WEIGHTS,
    whole_epochs: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    mix_column: str = "mix",
) -> DataFrame:
    """All rows and columns of `documents`, with a struct `mix_column`: how often the mix takes each one, and why.

    Sources in code point order, null last, weigh `weights` in turn and share `total_share` of all words; none
    gets more than `max_epochs` times its own, nor less than `whole_epochs` times: a source that is
    larger than its share stays whole, and only the others are repeated. The struct holds `copies`, `source_size` and
    `target` (both in words). Texts without words are taken like their neighbours.
    Copies depend on ids, sizes and the seed alone, so reruns agree. Rows that share an id and a size are taken alike.
    """
    source = F.col(source_column)
    sized = settle(
        documents.select(
            source.alias("source"), _words(F.col(text_column)).alias("size"), _draw(F.col(id_column)).alias("draw")
        )
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.max("size").alias("largest")).collect()
    totals.sort(key=lambda row: (row["source"] is None, row["source"]))
    sizes = np.array([row["size"] for row in totals], np.float64)
    weighed = np.array([weights[place % len(weights)] for place in range(len(totals))], np.float64)
    targets = water_fill(sizes, weighed, total_share * sizes.sum(), max_epochs, whole_epochs)
    passes = np.floor(np.divide(targets, sizes, out=np.zeros(len(sizes)), where=sizes > 0) + 1e-12)
    passes = np.maximum(passes, whole_epochs)
    rests = np.maximum(targets - passes * sizes, 0)
    selected = _selections(sized, totals, rests, targets * MISSING_SHARE)
    rows = [
        (row["source"], row["size"], float(target), int(whole), chosen)
        for row, target, whole, chosen in zip(totals, targets, passes, selected, strict=True)
    ]
    sources = documents.sparkSession.createDataFrame(
        rows, f"mixed_source string, source_size bigint, target double, passes bigint, selected {_SELECTED}"
    )
    # One column whose name the documents do not have, so that theirs may have any.
    plan = unused_name(documents, "plan")
    planned = _small(sources.select(F.struct("*").alias(plan)), len(rows))
    draw, size = _draw(F.col(id_column)), _words(F.col(text_column))
    again = F.exists(
        F.col(plan)["selected"],
        lambda part: (draw >= part["first"])
        & (draw < part["past"])
        & (part["most"].isNull() | ((size > part["over"]) & (size <= part["most"]))),
    )
    copies = F.col(plan)["passes"] + again.cast("long")
    mix = F.struct(
        copies.alias("copies"), F.col(plan)["source_size"].alias("source_size"), F.col(plan)["target"].alias("target")
    )
    joined = documents.join(planned, source.eqNullSafe(F.col(plan)["mixed_source"]))
    return joined.select(*(documents[name] for name in documents.columns), mix.alias(mix_column))


def _small(plan: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(plan) if rows <= BROADCAST_SOURCES else plan


def _selections(sized: DataFrame, totals: list, rests: np.ndarray, missing: np.ndarray) -> list[list[tuple]]:
    """For each source, which documents together have the words of its partial pass.

    These are parts of the seeded order: from the `first` draw to before the `past` one, all documents with more words
    than `over` and no more than `most`, or all if `most` is null. Each further part begins behind the document that
    was too large for what the last one left. A source with large documents is gone through for them first.
    """
    end = 1 << _DRAW_BITS
    selected: list[list[tuple]] = [[] for _ in totals]
    left = np.floor(rests).astype(np.int64).tolist()
    large = [int(words * LARGE_SHARE) for words in left]
    wanted = [
        (place, row["source"], 0, left[place], *((large[place], left[place]) if row["largest"] > large[place] else (-1, None)))
        for place, row in enumerate(totals)
        if left[place]
    ]
    while wanted:
        found = {row["place"]: (row["past"], row["words"]) for row in _next_parts(sized, wanted).collect()}
        following = []
        for place, source, first, _, over, most in wanted:
            past, words = found.get(place, (end, 0))
            left[place] -= words
            if words:
                selected[place].append((first, past, over, most))
            if left[place] <= missing[place]:
                continue
            if past < end and left[place] > over:
                fits = left[place] if most is None else min(most, left[place])
                following.append((place, source, past + 1, left[place], over, fits))
            elif over >= 0:
                following.append((place, source, 0, left[place], -1, min(large[place], left[place])))
        wanted = following
    return selected


def _next_parts(sized: DataFrame, wanted: list[tuple]) -> DataFrame:
    """The `past` draw of each wanted part, before the first document that is too much, and the part's `words`.

    Sums per bin of draws show the bin in which this happens. Only this bin is gone through one by one.
    """
    columns = "place int, wanted_source string, first bigint, left bigint, over bigint, most bigint"
    parts = _small(sized.sparkSession.createDataFrame(wanted, columns), len(wanted))
    fits = F.expr("draw >= first AND (most IS NULL OR size > over AND size <= most)")
    placed = sized.join(parts, F.col("source").eqNullSafe(F.col("wanted_source")) & fits).select(
        "place", "left", "size", "draw", F.shiftright("draw", _DRAW_BITS - _BIN_BITS).alias("bin")
    )
    upto = F.sum("words").over(Window.partitionBy("place").orderBy("bin"))
    bins = placed.groupBy("place", "left", "bin").agg(F.sum("size").alias("words")).withColumn("upto", upto)
    crossed = F.when(F.col("upto") > F.col("left"), F.struct("bin", (F.col("upto") - F.col("words")).alias("before")))
    ends = settle(bins.groupBy("place").agg(F.min(crossed).alias("crossed"), F.max("upto").alias("all_words")))
    last = ends.where("crossed is not null").select("place", "crossed.*")
    within = F.col("before") + F.sum("size").over(Window.partitionBy("place").orderBy("draw"))
    inside = placed.join(_small(last, len(wanted)), ["place", "bin"]).withColumn("within", within)
    too_much = F.col("within") > F.col("left")
    stopped = inside.groupBy("place").agg(
        F.min(F.when(too_much, F.col("draw"))).alias("past"),
        F.coalesce(F.max(F.when(~too_much, F.col("within"))), F.max("before")).alias("words"),
    )
    whole = ends.where("crossed is null").select("place", F.lit(1 << _DRAW_BITS).alias("past"), "all_words")
    return stopped.union(whole)


def weighted_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    mixed = with_copies(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source", "text"))
    sized = mixed.select("doc_id", _words(F.col("text")).alias("size"), "mix")
    return sized.select(
        "doc_id", "size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("size")).alias("taken")
    )
