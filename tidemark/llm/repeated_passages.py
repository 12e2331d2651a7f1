"""Remove passages that an earlier document already has, by partitioning super-k-mers.

Every window of words has a minimiser: the smallest hash among its short word runs. Consecutive windows mostly
share theirs, so they travel together, as one packed string of words, to the bucket that the minimiser names.
Equal windows have equal minimisers and meet in one bucket, where sorting brings them together.

Some word runs stand in a large share of all documents and would overfill their bucket. A sample shows which.
They are minimisers only of windows made of nothing else, and those go to the bucket of their own hash. Windows that are that frequent
themselves are few; their first documents are found by aggregation and broadcast. The sample only decides the
way a window takes: every window is counted either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.membership import broadcast_slots, may_hold
from tidemark.llm.texts import bucket_count, map_columns, settle
from tidemark.llm.words import AS_WRITTEN, covered, fold, mix, sliding_minimum, window_hashes, word_hashes

WINDOW_WORDS = 13
GRAM_WORDS = 3
SAMPLED_ONE_IN = 64
FREQUENT_SHARE = 1 / 200
MOST_FREQUENT = 1 << 16
_FLUSH_BYTES = 8 << 20
_NO_DOCUMENT = np.iinfo(np.int64).max
_LAST = np.uint64(1 << 63)
_CODEC = pa.Codec("zstd", compression_level=3)


def _hashes(text: str | None) -> np.ndarray:
    return word_hashes(fold(text, AS_WRITTEN))[0]


def _places(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places in an ordered array; -1 for values that it lacks."""
    if not len(ordered):
        return np.full(len(values), -1)
    places = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[places] == values, places, -1)


def _frequent_runs(documents: DataFrame, length: int) -> np.ndarray:
    """Hashes of the word runs that stand in a large share of the sampled documents, ordered."""

    def runs_once(ids: list, texts: list) -> Iterator[dict]:
        for text in texts:
            yield {"run": np.unique(window_hashes(_hashes(text), length)).view(np.int64)}

    sample = documents.where(F.pmod(F.xxhash64("id"), F.lit(SAMPLED_ONE_IN)) == 0)
    least = max(8, int(sample.count() * FREQUENT_SHARE))
    runs = map_columns(sample, runs_once, "run bigint").groupBy("run").count().where(F.col("count") >= least)
    rows = runs.orderBy(F.desc("count"), "run").limit(MOST_FREQUENT).collect()
    return np.sort(np.array([row["run"] for row in rows], np.int64).view(np.uint64))


def _first_documents(documents: DataFrame, windows: np.ndarray, length: int) -> np.ndarray:
    """The smallest id among all documents that hold each window."""
    first = np.full(len(windows), _NO_DOCUMENT)
    if not len(windows):
        return first

    def smallest(ids: list, texts: list) -> Iterator[dict]:
        own = np.full(len(windows), _NO_DOCUMENT)
        for document, text in zip(ids, texts, strict=True):
            found = _places(windows, window_hashes(_hashes(text), length))
            found = found[found >= 0]
            own[found] = np.minimum(own[found], document)
        seen = np.flatnonzero(own < _NO_DOCUMENT)
        yield {"place": seen, "first": own[seen]}

    rows = map_columns(documents, smallest, "place int, first bigint").groupBy("place").agg(F.min("first").alias("first"))
    for row in rows.collect():
        first[row["place"]] = row["first"]
    return first


def _pack(ids: np.ndarray, firsts: np.ndarray, pasts: np.ndarray, words: bytes) -> bytes:
    header = np.concatenate((np.array([len(ids)]), ids, firsts, pasts)).astype(np.int64).tobytes()
    size = np.array([len(header) + len(words)], np.int64).tobytes()
    return size + _CODEC.compress(header + words, asbytes=True)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    size = int(np.frombuffer(packed[:8], np.int64)[0])
    content = _CODEC.decompress(packed[8:], decompressed_size=size, asbytes=True)
    count = int(np.frombuffer(content[:8], np.int64)[0])
    ids, firsts, pasts = np.frombuffer(content, np.int64, 3 * count, 8).reshape(3, count)
    return ids, firsts, pasts, content[8 + 24 * count :]


def _runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and past-the-end place of each run of equal values."""
    edges = np.flatnonzero(np.concatenate((np.ones(1, bool), marks[1:] != marks[:-1], np.ones(1, bool))))
    return edges[:-1], edges[1:]


class _Packer:
    """Collects the super-k-mers of some documents and packs them by bucket."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.clear()

    def clear(self) -> None:
        self.columns, self.slices, self.known, self.size = [], [], [], 0

    def add(self, document: int, firsts: np.ndarray, pasts: np.ndarray, keys: np.ndarray, slices: list[bytes]) -> None:
        named = (keys % np.uint64(self.buckets)).astype(np.int64)
        self.columns.append(np.stack((named, np.full(len(firsts), document), firsts, pasts)))
        self.slices += slices
        self.size += int((pasts - firsts).sum()) * 8

    def rows(self) -> dict:
        buckets, packed = [], []
        if self.columns:
            named, ids, firsts, pasts = np.concatenate(self.columns, axis=1)
            order = np.argsort(named, kind="stable")
            named, ids, firsts, pasts = named[order], ids[order], firsts[order], pasts[order]
            slices = [self.slices[place] for place in order.tolist()]
            for low, high in zip(*_runs(named), strict=True):
                buckets.append(int(named[low]))
                packed.append(_pack(ids[low:high], firsts[low:high], pasts[low:high], b" ".join(slices[low:high])))
        if self.known:
            ids, firsts, pasts = np.concatenate(self.known, axis=1)
            buckets.append(int(ids[0] % self.buckets))
            packed.append(_pack(ids, firsts, pasts, b""))
        self.clear()
        return {"bucket": buckets, "packed": packed}


def _later_copies(ids: np.ndarray, firsts: np.ndarray, pasts: np.ndarray, words: bytes, length: int) -> dict:
    """Spans of the windows of one bucket that a smaller document id holds too."""
    hashes = word_hashes(words)[0]
    counts = pasts - firsts
    begins = np.cumsum(counts) - counts
    owner = np.repeat(np.arange(len(ids)), counts)
    windows = window_hashes(hashes, length)
    valid = np.flatnonzero(np.arange(len(windows)) + length <= (begins + counts)[owner[: len(windows)]])
    order = valid[np.argsort(windows[valid], kind="stable")]
    low, high = _runs(windows[order])
    repeated = np.sort(order[np.repeat(high - low > 1, high - low)])
    # A second, independent hash settles what the first one brought together.
    second = window_hashes(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), length)[repeated]
    holders = ids[owner[repeated]]
    order = np.lexsort((holders, second, windows[repeated]))
    changed = (windows[repeated][order][1:] != windows[repeated][order][:-1]) | (second[order][1:] != second[order][:-1])
    groups = np.cumsum(np.concatenate((np.zeros(min(1, len(order)), bool), changed)))
    heads = np.flatnonzero(np.concatenate((np.ones(min(1, len(order)), bool), changed)))
    later = np.zeros(len(repeated), bool)
    later[order] = holders[order] > holders[order][heads][groups]
    found = repeated[later]
    if not len(found):
        return {"id": [], "first_word": [], "past_word": []}
    low, high = _runs(found - np.arange(len(found)) + owner[found] * (len(hashes) + 1))
    at, until, whose = found[low], found[high - 1] + length, owner[found[low]]
    shift = firsts[whose] - begins[whose]
    return {"id": ids[whose], "first_word": at + shift, "past_word": until + shift}


def repeated_spans(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Word spans of every document made of windows that also begin in a document with a smaller id.

    Words stand between white space and count as written. Spans may overlap: `first_word` is inside, `past_word`
    is not. Ids are integers; rows without an id, null texts and texts shorter than a window have no spans. A
    window repeated only within one document, or within rows of one id, is not a repeat.
    """
    texts = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    gram_words = min(GRAM_WORDS, window_words)
    frequent_grams = np.unique(_frequent_runs(texts, gram_words) >> np.uint64(1))
    frequent_windows = _frequent_runs(texts, window_words)
    first_documents = _first_documents(texts, frequent_windows, window_words)
    buckets = bucket_count(texts)

    def super_k_mers(ids: list, texts: list) -> Iterator[dict]:
        packer = _Packer(buckets)
        for document, text in zip(ids, texts, strict=True):
            folded = fold(text, AS_WRITTEN)
            hashes, starts, ends = word_hashes(folded)
            if len(hashes) < window_words:
                continue
            grams = window_hashes(hashes, gram_words) >> np.uint64(1)
            if len(frequent_grams):
                # Frequent runs come last in the order: only a window made of nothing else has one for a minimiser.
                grams[_places(frequent_grams, grams) >= 0] |= _LAST
            keys = sliding_minimum(grams, window_words - gram_words + 1)
            travels = np.ones(len(keys), bool)
            if len(frequent_grams):
                windows = window_hashes(hashes, window_words)
                keys = np.where(keys >= _LAST, windows, keys)
                known = _places(frequent_windows, windows)
                travels = known < 0
                later = np.flatnonzero(~travels & (first_documents[known] < document)) if len(frequent_windows) else []
                if len(later):
                    packer.known.append(np.stack((np.full(len(later), document), later, later + window_words)))
            low, high = _runs(np.where(travels, keys | np.uint64(1), np.uint64(0)))
            low, high = low[travels[low]], high[travels[low]]
            pasts = high + window_words - 1
            slices = [folded[a:b] for a, b in zip(starts[low].tolist(), ends[pasts - 1].tolist(), strict=True)]
            packer.add(document, low, pasts, mix(keys[low] | np.uint64(1)), slices)
            if packer.size > _FLUSH_BYTES:
                yield packer.rows()
        yield packer.rows()

    def bucket_spans(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in stream for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for _, bucket in groupby(rows, key=lambda row: row[0]):
            parts = [_unpack(packed) for _, packed in bucket]
            for ids, firsts, pasts, words in parts:
                if not words:
                    yield pa.RecordBatch.from_pydict({"id": ids, "first_word": firsts, "past_word": pasts})
            if parts := [part for part in parts if part[3]]:
                ids, firsts, pasts = (np.concatenate([part[place] for part in parts]) for place in range(3))
                words = b" ".join(part[3] for part in parts)
                yield pa.RecordBatch.from_pydict(
                    {name: pa.array(column, pa.int64()) for name, column in
                     _later_copies(ids, firsts, pasts, words, window_words).items()}
                )

    packed = map_columns(texts, super_k_mers, "bucket int, packed binary")
    spans = packed.repartition("bucket").sortWithinPartitions("bucket")
    return spans.mapInArrow(bucket_spans, "id bigint, first_word bigint, past_word bigint").withColumnRenamed(
        "id", id_column
    )


def without_repeated_passages(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Each document's remaining words, joined by blanks, with its words before and the number removed.

    Takes the options of `repeated_spans`. Returns the id, `n_words`, `n_removed` and `kept` for every row.
    """
    spans = repeated_spans(documents, id_column=id_column, text_column=text_column, window_words=window_words)
    by_document = settle(
        spans.groupBy(F.col(id_column).alias("id")).agg(
            F.collect_list("first_word").alias("firsts"), F.collect_list("past_word").alias("pasts")
        )
    )
    slots = broadcast_slots(by_document, F.xxhash64("id"))
    id_type = documents.schema[id_column].dataType.simpleString()

    @F.pandas_udf("boolean")
    def may_change(hashed: pd.Series) -> pd.Series:
        return pd.Series(may_hold(slots.value, hashed.to_numpy(np.int64)))

    def strip(ids: list, texts: list, firsts: list, pasts: list) -> Iterator[dict]:
        counts, removed, kept = [], [], []
        for text, first, past in zip(texts, firsts, pasts, strict=True):
            words = fold(text, AS_WRITTEN).split()
            counts.append(len(words))
            if first:
                inside = covered(np.array(first), np.array(past), len(words))
                words = [word for word, gone in zip(words, inside.tolist(), strict=True) if not gone]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        yield {"id": ids, "n_words": counts, "n_removed": removed, "kept": kept}

    texts = documents.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        may_change(F.xxhash64(F.col(id_column).cast("long"))).alias("changes"),
    )
    empty = F.array().cast("array<bigint>")
    same = texts.where(~F.col("changes")).select("id", "text", empty.alias("firsts"), empty.alias("pasts"))
    changed = texts.where("changes").join(by_document, "id", "left").select("id", "text", "firsts", "pasts")
    schema = f"id {id_type}, n_words bigint, n_removed bigint, kept string"
    return map_columns(same.unionByName(changed), strip, schema).withColumnRenamed("id", id_column)


def first_use_texts(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has, as a digest."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return without_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
