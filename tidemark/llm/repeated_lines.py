"""Remove lines that many documents share, by probing arrays behind a minimal perfect hash.

An index of the lines that several documents hold is built in shards. Each shard is one row: a minimal perfect hash
over the hashes of its lines, and three arrays in slot order with a fingerprint of the line, the number of documents
that hold it and the largest id among them. Documents do not join lines: they look their lines' hashes up in the arrays.

Lines in more than one in 10,000 of all line places are at most 10,000, whatever the size of the corpus. Their arrays
go to every task, so no shard has to answer for a line that a third of the documents hold. The hashes of other lines
travel to their shard, if a sketch of fixed size holds them, and pass its arrays in a stream.

Lines are known by 64-bit hashes of their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.membership import broadcast_slots, may_hold
from tidemark.llm.perfect_hash import PerfectHash
from tidemark.llm.texts import map_columns, settle, small_batches
from tidemark.llm.words import ONLY_LOWERED, WHITE_SPACE, fold

#: Lines with at least this share of all line places are looked up in every task; there are at most 1 / share.
EVERYWHERE_SHARE = 1 / 10_000
LINES_IN_A_SHARD = 1_000_000
_BLANKS = WHITE_SPACE.decode()
_INDEX = "shard int, levels array<binary>, fingerprints binary, counts binary, last_ids binary"


def _line_hash(line: str, least_length: int) -> int | None:
    """A line's hash without outer white space and with A-Z in lower case; None for short lines."""
    key = line.strip(_BLANKS)
    if len(key) < least_length:
        return None
    return int.from_bytes(blake2b(fold(key, ONLY_LOWERED), digest_size=8).digest(), "little", signed=True)


class _Arrays:
    """One shard of the index."""

    def __init__(self, levels: list[bytes], fingerprints: bytes, counts: bytes, last_ids: bytes):
        self.hash = PerfectHash(levels)
        self.fingerprints = np.frombuffer(fingerprints, np.uint32)
        self.counts = np.frombuffer(counts, np.uint32)
        self.last_ids = np.frombuffer(last_ids, np.int64)

    def look_up(self, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of documents and the largest id for each line hash; 0 documents for lines not in the index."""
        if not len(self.counts):
            return np.zeros(len(lines), np.uint32), np.zeros(len(lines), np.int64)
        keys = lines.view(np.uint64)
        slots = self.hash.slots(keys)
        known = (slots >= 0) & (self.fingerprints[slots] == (keys >> np.uint64(32)).astype(np.uint32))
        return np.where(known, self.counts[slots], 0), self.last_ids[slots]


def _pack(lines: np.ndarray, counts: np.ndarray, last_ids: np.ndarray) -> dict:
    keys = lines.view(np.uint64)
    hashed = PerfectHash.of(keys)
    order = np.argsort(hashed.slots(keys))
    return {
        "levels": hashed.bits,
        "fingerprints": (keys[order] >> np.uint64(32)).astype(np.uint32).tobytes(),
        "counts": np.minimum(counts[order], 2**32 - 1).astype(np.uint32).tobytes(),
        "last_ids": last_ids[order].astype(np.int64).tobytes(),
    }


def line_places(documents: DataFrame, id_column: str, text_column: str, least_length: int) -> DataFrame:
    """The `line` hashes of each document `id`, every one once. Short lines and rows without an id have none."""

    def lines_once(ids: list, texts: list) -> Iterator[dict]:
        lines, holders = [], []
        for document, text in zip(ids, texts, strict=True):
            found = {_line_hash(line, least_length) for line in (text or "").split("\n")} - {None}
            lines += found
            holders += [document] * len(found)
        yield {"line": lines, "id": holders}

    texts = documents.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long"), text_column)
    return map_columns(texts, lines_once, "line bigint, id bigint")


def shared_lines(places: DataFrame, least_documents: int) -> DataFrame:
    """Each `line` that enough documents hold, with their number (`count`) and the largest id (`last_id`)."""
    counted = places.groupBy("line").agg(F.count_distinct("id").alias("count"), F.max("id").alias("last_id"))
    return counted.where(F.col("count") >= least_documents)


def line_index(lines: DataFrame, shards: int) -> DataFrame:
    """The lines of `shared_lines` as one row of arrays per shard."""

    def shard_arrays(rows: pd.DataFrame) -> pd.DataFrame:
        columns = (rows[name].to_numpy(np.int64) for name in ("line", "count", "last_id"))
        return pd.DataFrame([{"shard": rows["shard"].iloc[0], **_pack(*columns)}])

    return lines.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(shard_arrays, _INDEX)


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int")


def later_places(places: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """The places (`line`, `id`) of indexed lines in documents other than the last one that holds the line.

    A shard's arrays come first and its lines after them, so a task holds one shard and one batch at a time.
    """
    columns = ("shard", "line", "id", "levels", "fingerprints", "counts", "last_ids")
    arrays = index.select("*", F.lit(None).cast("long").alias("line"), F.lit(None).cast("long").alias("id"))
    asked = places.withColumn("shard", _shard(shards))
    both = arrays.select(*columns).unionByName(asked, allowMissingColumns=True)

    def probe(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, arrays = None, None
        for batch in stream:
            shard = batch.column("shard").to_numpy()
            begins = np.flatnonzero(np.diff(shard, prepend=-1))
            for low, high in zip(begins, [*begins[1:], len(shard)], strict=True):
                rows = batch.slice(low, high - low)
                if rows.column("levels")[0].is_valid:
                    at, arrays = shard[low], _Arrays(*(rows.column(name)[0].as_py() for name in columns[3:]))
                    rows = rows.slice(1)
                if shard[low] != at or not len(rows):
                    continue
                lines, ids = rows.column("line").to_numpy(), rows.column("id").to_numpy()
                counts, last_ids = arrays.look_up(lines)
                later = (counts > 0) & (last_ids != ids)
                yield pa.RecordBatch.from_pydict({"line": lines[later], "id": ids[later]})

    dealt = both.repartition("shard").sortWithinPartitions("shard", F.col("levels").isNull())
    return dealt.mapInArrow(probe, "line bigint, id bigint")


def without_shared_lines(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_length: int = 20,
    least_documents: int = 3,
) -> DataFrame:
    """Each document's text without the lines that at least `least_documents` documents hold.

    Lines end at a line feed and are compared without white space at both ends and with A-Z in lower case. Those of
    fewer than `least_length` characters always stay. A shared line stays in the document with the largest id, as
    often as it stands there. Ids are integers; rows that share an id are one document, and rows without an id keep
    all their lines and count nowhere. A null text is one empty line. Returns the id, `n_lines`, `n_dropped` and
    `kept`, the remaining lines, for every row.
    """
    spark = documents.sparkSession
    small_batches(spark)
    places = settle(line_places(documents, id_column, text_column, least_length))
    shared = settle(shared_lines(places, least_documents))
    everywhere_from = max(least_documents, int(places.count() * EVERYWHERE_SHARE) + 1)
    common = shared.where(F.col("count") >= everywhere_from).toPandas()
    everywhere = spark.sparkContext.broadcast(
        _pack(*(common[name].to_numpy(np.int64) for name in ("line", "count", "last_id")))
    )

    rare = shared.where(F.col("count") < everywhere_from)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shared.count() // LINES_IN_A_SHARD + 1)
    sketch = broadcast_slots(rare, F.col("line"))

    def asked(lines: list, ids: list) -> Iterator[dict]:
        chosen = may_hold(sketch.value, np.array(lines, np.int64))
        yield {"line": np.array(lines, np.int64)[chosen], "id": np.array(ids, np.int64)[chosen]}

    later = later_places(map_columns(places, asked, "line bigint, id bigint"), line_index(rare, shards), shards)
    dropped = settle(later.groupBy("id").agg(F.collect_list("line").alias("dropped")))
    changed = broadcast_slots(dropped, F.xxhash64("id"))

    @F.pandas_udf("boolean")
    def may_change(hashed: pd.Series) -> pd.Series:
        return pd.Series(may_hold(changed.value, hashed.to_numpy(np.int64)))

    def strip(ids: list, texts: list, dropped: list) -> Iterator[dict]:
        arrays = _Arrays(**everywhere.value)
        totals, gone, kept = [], [], []
        for document, text, own in zip(ids, texts, dropped, strict=True):
            lines = (text or "").split("\n")
            hashes = [_line_hash(line, least_length) for line in lines]
            leaves = set(own or ())
            if document is not None:
                known = np.array([one for one in hashes if one is not None], np.int64)
                counts, last_ids = arrays.look_up(known)
                leaves.update(known[(counts > 0) & (last_ids != document)].tolist())
            stay = [line for line, one in zip(lines, hashes, strict=True) if one not in leaves]
            totals.append(len(lines))
            gone.append(len(lines) - len(stay))
            kept.append("\n".join(stay))
        yield {"id": ids, "n_lines": totals, "n_dropped": gone, "kept": kept}

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    marked = texts.withColumn("changes", F.col("id").isNotNull() & may_change(F.xxhash64("id")))
    same = marked.where(~F.col("changes")).select("id", "text", F.lit(None).cast("array<bigint>").alias("dropped"))
    other = marked.where("changes").join(dropped, "id", "left").select("id", "text", "dropped")
    schema = "id bigint, n_lines bigint, n_dropped bigint, kept string"
    return map_columns(same.unionByName(other), strip, schema).withColumnRenamed("id", id_column)


def shared_line_free_texts(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the lines that three or more share, as a digest."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return without_shared_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
