"""Find benchmark passages in training documents by winnowed fingerprints.

Both sides are winnowed alike: of the k-gram hashes in each window of words, the smallest is kept as a
fingerprint. A window that two texts share therefore leaves the same fingerprint, at the same place in it, in
both. Joining the fingerprints finds every shared window; comparing the windows around each hit extends it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.membership import broadcast_slots, may_hold
from tidemark.llm.texts import map_columns, settle
from tidemark.llm.words import LETTERS_DIGITS, fold, sliding_minimum, window_hashes, word_hashes

WINDOW_WORDS = 10
_FINGERPRINT = "array<struct<hash: bigint, place: int, length: int, windows: array<bigint>>>"


def fingerprints(hashes: np.ndarray, length: int, outside: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnow a text: fingerprint hashes, their word places, and the hashes of all windows around each.

    Row i of the last holds the windows that begin 0, 1, 2 ... words before place i and still cover its k-gram;
    `outside` stands for those that would leave the text.
    """
    gram = (length + 1) // 2
    reach = length - gram + 1
    windows = window_hashes(hashes, length)
    if not len(windows):
        return hashes[:0], np.zeros(0, np.int64), np.zeros((0, reach), np.uint64)
    grams = window_hashes(hashes, gram)
    smallest = sliding_minimum(grams, reach)
    kept = np.zeros(len(grams), bool)
    for step in range(reach):
        kept[step : step + len(smallest)] |= grams[step : step + len(smallest)] == smallest
    places = np.flatnonzero(kept)
    begins = places[:, None] - np.arange(reach)
    inside = (begins >= 0) & (begins < len(windows))
    around = np.where(inside, windows[np.clip(begins, 0, len(windows) - 1)], np.uint64(outside))
    return grams[places], places, around


def _fingerprint_rows(hashes: np.ndarray, length: int, outside: int, slots: np.ndarray | None) -> list[dict]:
    values, places, around = fingerprints(hashes, length, outside)
    if slots is not None:
        kept = may_hold(slots, values)
        values, places, around = values[kept], places[kept], around[kept]
    rows = zip(values.view(np.int64).tolist(), places.tolist(), around.view(np.int64).tolist(), strict=True)
    return [{"hash": value, "place": place, "length": length, "windows": windows} for value, place, windows in rows]


def unnamed_text(id_column: str, text_column: str) -> Column:
    """What tells rows without an id apart: what is found in a row depends on its text alone."""
    return F.when(F.col(id_column).isNull(), F.xxhash64(text_column))


def contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Every document's word count, and every place where a window of a benchmark item occurs.

    Words are runs of letters, digits and characters beyond ASCII; case of A-Z does not count. A window is
    `window_words` consecutive words of an item, or the whole of a shorter item. Texts that are null or have no
    word hold no window. Rows that share an id count as one document; rows without an id are told apart by
    `unnamed_text`, a hash of their text that is null for all others. The first result has the id, `unnamed_text` and
    `n_words`, one row per input row; the second the id, `unnamed_text`, `first_word`, `past_word` and `items` of
    each window found. However many items share a window, it is found once, with the ids of them all.
    """

    def item_fingerprints(items: list, texts: list) -> Iterator[dict]:
        found = []
        for item, text in zip(items, texts, strict=True):
            hashes = word_hashes(fold(text, LETTERS_DIGITS))[0]
            if len(hashes):
                found += [(item, row) for row in _fingerprint_rows(hashes, min(window_words, len(hashes)), 1, None)]
        yield {"item": [item for item, _ in found]} | {
            name: [row[name] for _, row in found] for name in ("hash", "length", "windows")
        }

    item_type = benchmark.schema[item_column].dataType.simpleString()
    items = settle(
        map_columns(
            benchmark.select(item_column, item_text_column),
            item_fingerprints,
            f"item {item_type}, hash bigint, length int, windows array<bigint>",
        )
    )
    lengths = sorted(row[0] for row in items.select("length").distinct().collect())
    slots = broadcast_slots(items, F.col("hash"))

    def document_fingerprints(ids: list, unnamed: list, texts: list) -> Iterator[dict]:
        counts, found = [], []
        for text in texts:
            hashes = word_hashes(fold(text, LETTERS_DIGITS))[0]
            counts.append(len(hashes))
            found.append([row for length in lengths for row in _fingerprint_rows(hashes, length, 0, slots.value)])
        yield {"id": ids, "unnamed_text": unnamed, "n_words": counts, "found": found}

    id_type = documents.schema[id_column].dataType.simpleString()
    scanned = settle(
        map_columns(
            documents.select(id_column, unnamed_text(id_column, text_column).alias("unnamed_text"), text_column),
            document_fingerprints,
            f"id {id_type}, unnamed_text bigint, n_words bigint, found {_FINGERPRINT}",
        )
    )
    each_window = F.posexplode("windows").alias("step", "window")
    shared = ["hash", "length", "step", "window"]
    known = items.select("item", "hash", "length", each_window).groupBy(shared)
    candidates = scanned.select("id", "unnamed_text", F.inline("found")).select("*", each_window)
    first_word = F.col("place") - F.col("step")
    spans = candidates.join(known.agg(F.array_sort(F.collect_set("item")).alias("items")), shared).select(
        F.col("id").alias(id_column),
        "unnamed_text",
        first_word.alias("first_word"),
        (first_word + F.col("length")).alias("past_word"),
        "items",
    )
    return scanned.select(F.col("id").alias(id_column), "unnamed_text", "n_words"), spans


def contamination(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items that they come from.

    Takes the options of `contaminated_spans`. Items without an id mark words but are not listed.
    """
    id_column = options.get("id_column", "doc_id")
    counts, spans = contaminated_spans(documents, benchmark, **options)
    merged = F.expr(
        "aggregate(sort_array(spans), struct(0L AS words, 0L AS past), (total, span) -> struct("
        "total.words + greatest(0L, span.past_word - greatest(total.past, span.first_word)) AS words,"
        "greatest(total.past, span.past_word) AS past), total -> total.words)"
    )
    long_span = F.struct(F.col("first_word").cast("long"), F.col("past_word").cast("long"))
    hits = (
        spans.groupBy(F.col(id_column).alias("hit_id"), F.col("unnamed_text").alias("hit_text"))
        .agg(
            F.collect_set(long_span.cast("struct<first_word: bigint, past_word: bigint>")).alias("spans"),
            F.flatten(F.collect_set(F.col("items").cast("array<string>"))).alias("items"),
        )
        .select("hit_id", "hit_text", merged.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))
    )
    same = F.col(id_column).eqNullSafe(F.col("hit_id")) & F.col("unnamed_text").eqNullSafe(F.col("hit_text"))
    return counts.join(hits, same, "left").select(
        id_column,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document: word counts, a digest of the items found, and a verdict."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables}/benchmark.parquet")
    return contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
