"""Join near-copies of documents on the Jaccard similarity of their word n-grams, exactly.

1. Equal n-gram sets become one set.
2. A set's hash range is cut into segments, a few more than the n-grams in which two similar sets can differ.
   Similar sets thus have equal segments. Sets that share one form a group around a leader: the member whose
   segments are shared most.
3. A group, cut into chunks of bounded size, is the unit of the token-group matrix. Members are compared with
   the leader first. For those that it does not settle, the tokens that other members hold bound the overlap
   with any of them. Only sets whose bound reaches the threshold open the group and are compared one by one.
4. The links give each document its component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import component_ids
from tidemark.llm.membership import broadcast_slots, may_hold
from tidemark.llm.texts import bucket_count, map_columns, settle, settle_small
from tidemark.llm.words import LOWER_CASE, distinct, fold, mix, window_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: A chunk of a group has about so many sets, and n-grams in all of them, at most.
CHUNK_SETS = 256
CHUNK_TOKENS = 1 << 21
#: Most sets have no similar one; a sparse sketch (32 MB) lets their chance hits stay below the number that counts.
SEGMENT_SLOTS = 1 << 28


def shingles(text: str | None, length: int) -> np.ndarray:
    """Sorted hashes of a text's different word n-grams; of all its words, if they are fewer."""
    hashes = word_hashes(fold(text, LOWER_CASE))[0]
    return distinct(window_hashes(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def set_name(tokens: np.ndarray) -> int:
    """One 64-bit name for a set of hashes."""
    return int(mix(np.array([mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))])).view(np.int64)[0])


def _size_classes(percent: int) -> np.ndarray:
    """Lower bounds of size classes: similar sets lie in one class or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


def segment_names(tokens: np.ndarray, percent: int, classes: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Hashes of a set's segments, for its own size class and the next one.

    Beside them stands how many of them, at least, any similar set of that class has too.
    """
    own = int(np.searchsorted(classes, len(tokens), side="right")) - 1
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens), out=sums[1:])
    names = []
    for size_class in (own, own + 1):
        largest = int(classes[size_class + 1]) - 1
        # Sets of sizes a and b that reach the similarity differ in at most (a + b)(100 - p)/(100 + p) tokens.
        most_apart = 2 * largest * (100 - percent) // (100 + percent)
        spare = 2 + most_apart // 8
        count = most_apart + spare
        borders = np.arange(1, count, dtype=np.uint64) * np.uint64((2**64 - 1) // count)
        cuts = np.concatenate(([0], np.searchsorted(tokens, borders), [len(tokens)]))
        place = np.arange(count, dtype=np.uint64) + np.uint64(size_class << 40)
        own_names = mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ mix(place))
        # At least `spare` segments of similar sets are equal. Empty ones matter only if both sets have so many.
        filled = cuts[1:] > cuts[:-1]
        empty = int(count - filled.sum())
        names.append((own_names, 1) if empty >= spare else (own_names[filled], spare - empty))
    return names


def _packed(tokens: np.ndarray) -> bytes:
    """The upper 48 bits of each hash: enough to tell the tokens of two sets apart."""
    return tokens.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    tokens = np.zeros((len(packed) // 6, 8), np.uint8)
    tokens[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return tokens.view(">u8").ravel().astype(np.uint64)


def _similar(shared: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (size + sizes - shared)


def _chunk_links(rows: pd.DataFrame, percent: int) -> Iterator[tuple[int, int]]:
    """Links among the members of one chunk, and between its members and visiting sets, that connect all similar ones.

    Each pair that is already connected within the chunk is left out.
    """
    names, own = rows["set"].to_numpy(), ~rows["visits"].to_numpy()
    sets = [_unpacked(tokens) for tokens in rows["tokens"]]
    sizes = np.array([len(tokens) for tokens in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, tokens, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    begins = np.cumsum(sizes) - sizes
    component = np.arange(len(sets))
    matrix = np.zeros(len(values), bool)

    def compare(one: int, others: np.ndarray) -> Iterator[tuple[int, int]]:
        mine = tokens[begins[one] : begins[one] + sizes[one]]
        matrix[mine] = True
        shared = np.bincount(owner[matrix[tokens]], minlength=len(sets))[others]
        matrix[mine] = False
        for other in others[_similar(shared, sizes[one], sizes[others], percent)].tolist():
            if component[one] != component[other]:
                component[component == component[other]] = component[one]
                yield int(names[one]), int(names[other])

    # The bound: a set's tokens that any other set here holds too. Its partners have at least `percent` of its size.
    bound = np.bincount(owner, weights=holders[tokens] > 1, minlength=len(sets))
    opens = np.flatnonzero(100 * bound >= percent * sizes)
    if own.all():
        leader = int(np.argmax(rows["leads"].to_numpy()))
        yield from compare(leader, np.delete(np.arange(len(sets)), leader))
        for one in opens[component[opens] != component[leader]].tolist():
            yield from compare(one, opens[component[opens] != component[one]])
    else:
        hosts = opens[own[opens]]
        for visitor in opens[~own[opens]].tolist():
            yield from compare(visitor, hosts[component[hosts] != component[visitor]])


def _first_two(segments: np.ndarray, sets: np.ndarray) -> np.ndarray:
    """Places of at most two different sets for each segment; both arrays sorted by segment, then set."""
    new_segment = np.ones(len(segments), bool)
    new_segment[1:] = segments[1:] != segments[:-1]
    new_set = new_segment.copy()
    new_set[1:] |= sets[1:] != sets[:-1]
    kept = np.flatnonzero(new_set)
    heads = new_segment[kept]
    heads[1:] |= heads[:-1]
    return kept[heads]


def _shared_segments(texts: DataFrame, segments_of: Callable[[str | None], tuple[int, np.ndarray]]) -> DataFrame:
    """The upper halves, as `code`, of all segment names that several different sets may have.

    Names travel in packed arrays and only by their upper halves, next to those of their sets. Each batch sends at
    most two sets for a segment, so that no large group of copies meets in one bucket.
    """
    buckets = np.uint64(bucket_count(texts))
    half = np.uint64(32)

    def packed(texts: list) -> Iterator[dict]:
        found = [segments_of(text) for text in texts]
        found = [(name, segments) for name, segments in found if len(segments)]
        if found:
            names = np.array([name for name, _ in found], np.int64).view(np.uint64)
            sets = np.repeat(names, [len(segments) for _, segments in found]) >> half
            codes = np.concatenate([segments for _, segments in found]) >> half
            order = np.lexsort((sets, codes, codes % buckets))
            order = order[_first_two(codes[order], sets[order])]
            pairs, bucket = codes[order] << half | sets[order], (codes[order] % buckets).astype(np.int64)
            borders = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
            yield {
                "bucket": bucket[borders[:-1]],
                "pairs": [pairs[low:high].tobytes() for low, high in zip(borders[:-1], borders[1:], strict=True)],
            }

    def several(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in stream for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        for _, bucket in groupby(rows, key=lambda row: row[0]):
            pairs = distinct(np.frombuffer(b"".join(pairs for _, pairs in bucket), np.uint64))
            codes = pairs >> half
            shared = distinct(codes[1:][codes[1:] == codes[:-1]])
            yield pa.RecordBatch.from_arrays([pa.array(shared.view(np.int64))], names=["code"])

    rows = map_columns(texts.select("text"), packed, "bucket int, pairs binary")
    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(several, "code bigint")


def similar_sets(
    documents: DataFrame, *, id_column: str, text_column: str, shingle_words: int, similar_percent: int
) -> tuple[DataFrame, DataFrame]:
    """Every document's set (`id`, `n_shingles`, `set`), and links between sets that connect all similar ones."""
    classes = _size_classes(similar_percent)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def named(tokens: np.ndarray) -> list[tuple[np.ndarray, int]]:
        return segment_names(tokens, similar_percent, classes) if len(tokens) else []

    def segments_of(text: str | None) -> tuple[int, np.ndarray]:
        tokens = shingles(text, shingle_words)
        return (set_name(tokens), np.concatenate([names for names, _ in named(tokens)])) if len(tokens) else (0, tokens)

    slots = broadcast_slots(_shared_segments(texts, segments_of), F.col("code"), SEGMENT_SLOTS)

    def profile(ids: list, texts: list) -> Iterator[dict]:
        counts, names, kept = [], [], []
        for text in texts:
            tokens = shingles(text, shingle_words)
            counts.append(len(tokens))
            names.append(set_name(tokens) if len(tokens) else None)
            shared = []
            for segments, least in named(tokens):
                found = segments[may_hold(slots.value, segments >> np.uint64(32))]
                # A set with fewer shared segments has no similar one in this class.
                if len(found) >= least:
                    shared.append({"least": least, "names": found.view(np.int64).tolist()})
            kept.append(shared)
        yield {"id": ids, "n_shingles": counts, "set": names, "segments": kept}

    id_type = documents.schema[id_column].dataType.simpleString()
    columns = f"id {id_type}, n_shingles bigint, set bigint, segments array<struct<least: bigint, names: array<bigint>>>"
    profiles = settle(map_columns(texts, profile, columns))
    members = settle(_group_members(profiles))
    return profiles.select("id", "n_shingles", "set"), _group_links(
        members, _token_sets(texts, profiles, members, shingle_words), similar_percent
    )


def _group_members(profiles: DataFrame) -> DataFrame:
    """Which sets (`set`, of `n_shingles`) are compared in which group (`leader`).

    Similar sets have at least `least` segments in common. So each set can leave out the `least - 1` that most sets
    share, and still meets every similar one in a rarer segment: chance hits on common segments make no groups.
    """
    sets = profiles.where("size(segments) > 0").select("set", "n_shingles", "segments").dropDuplicates(["set"])
    uses = sets.select("set", "n_shingles", F.explode("segments").alias("own")).select(
        "set", "n_shingles", "own.least", F.explode("own.names").alias("segment")
    )
    counts = uses.groupBy("segment").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = (
        uses.join(counts, "segment")
        .groupBy("set", "n_shingles", "least")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "segment"))).alias("own"), F.sum("sets").alias("standing"))
    )
    rare = settle(
        ranked.where("size(own) >= least").select(
            "set",
            "n_shingles",
            "standing",
            F.explode(F.expr("slice(own, 1, int(size(own) - least + 1))")["segment"]).alias("segment"),
        )
    )
    leaders = rare.groupBy("segment").agg(
        F.max(F.struct("standing", "set"))["set"].alias("leader"), F.count("*").alias("sets")
    )
    return rare.join(leaders.where("sets > 1"), "segment").select("leader", "set", "n_shingles").distinct()


def _token_sets(texts: DataFrame, profiles: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """The n-gram hashes of each set that is in a group, read again from one of its documents."""
    wanted = members.select("set").distinct()
    holders = settle(
        profiles.where("set is not null").groupBy("set").agg(F.min("id").alias("id")).join(wanted, "set", "left_semi")
    )
    slots = broadcast_slots(holders, F.xxhash64("id"))

    def tokens(hashed: list, ids: list, texts: list) -> Iterator[dict]:
        kept = np.flatnonzero(may_hold(slots.value, np.array(hashed, np.int64))).tolist()
        sets = [shingles(texts[place], shingle_words) for place in kept]
        kept = [(ids[place], own) for place, own in zip(kept, sets, strict=True) if len(own)]
        yield {
            "id": [document for document, _ in kept],
            "set": [set_name(own) for _, own in kept],
            "tokens": [_packed(own) for _, own in kept],
        }

    id_type = texts.schema["id"].dataType.simpleString()
    read = map_columns(
        texts.select(F.xxhash64("id").alias("hashed"), "id", "text"), tokens, f"id {id_type}, set bigint, tokens binary"
    )
    # Rows may repeat an id, so the same set may have been read twice.
    return settle(read.join(holders, ["id", "set"], "left_semi").dropDuplicates(["id", "set"]).select("set", "tokens"))


def _chunk(name: Column, count: Column) -> Column:
    return F.pmod(F.xxhash64(name), count)


def _chunks() -> Column:
    """Into how many chunks a group's sets are dealt."""
    return F.ceil(F.greatest(F.count("*") / CHUNK_SETS, F.sum("n_shingles") / CHUNK_TOKENS))


def _group_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within all groups. Groups of many sets, or of very long ones, are compared chunk by chunk."""
    # Only large groups are counted in a table of their own: their many members need not meet in one task for it.
    sizes = settle_small(members.groupBy("leader").agg(_chunks().alias("chunks")).where("chunks > 1"))
    dealt = members.join(sizes, "leader", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1).cast("long")))
    chunked = dealt.withColumn("chunk", _chunk(F.col("set"), F.col("chunks")))
    at_home = chunked.where(F.col("set") != F.col("leader"))
    every_chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk")
    leading = dealt.where(F.col("set") == F.col("leader")).select("leader", "set", every_chunk)
    schema = "one bigint, other bigint"

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_chunk_links(rows, percent), columns=["one", "other"], dtype="int64")

    def with_tokens(rows: DataFrame, visits: Column) -> DataFrame:
        return rows.join(sets, "set").select(
            "leader", "chunk", "set", "tokens", visits.alias("visits"), (F.col("set") == F.col("leader")).alias("leads")
        )

    first = settle(
        with_tokens(at_home.select("leader", "set", "chunk").unionByName(leading), F.lit(False))
        .groupBy("leader", "chunk")
        .applyInPandas(links, schema)
    )
    # In a group of several chunks, sets that the first comparison left apart from the leader visit the others.
    large = at_home.where("chunks > 1")
    if large.isEmpty():
        return first
    settled = component_ids(first)
    place = settled.select(F.col("node").alias("set"), F.col("component"))
    lead = settled.select(F.col("node").alias("leader"), F.col("component").alias("lead_component"))
    apart = (
        large.join(place, "set", "left")
        .join(settle_small(lead.join(sizes, "leader", "left_semi")), "leader", "left")
        .where(~F.coalesce(F.col("component") == F.col("lead_component"), F.lit(False)))
    )
    visitors = apart.select("leader", "chunks", "set", "n_shingles", F.col("chunk").alias("home"))
    counts = settle_small(visitors.groupBy("leader").agg(_chunks().alias("parties")))
    visiting = (
        visitors.join(counts, "leader")
        .select("leader", "set", "home", _chunk(F.col("set") + 1, F.col("parties")).alias("party"), every_chunk)
        .where("chunk <> home")
    )
    hosts = large.join(counts, "leader").select(
        "leader", "chunk", "set", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parties") - 1)).alias("party")
    )
    blocks = (
        hosts.withColumn("visits", F.lit(False))
        .unionByName(visiting.drop("home").withColumn("visits", F.lit(True)))
        .join(sets, "set")
        .withColumn("leads", F.lit(False))
    )
    return first.unionByName(blocks.groupBy("leader", "chunk", "party").applyInPandas(links, schema))


def near_copy_components(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similar_percent: int = SIMILAR_PERCENT,
) -> DataFrame:
    """Each document's number of different shingles and the smallest id that links lead to from it.

    A shingle is `shingle_words` consecutive words between white space, A-Z in lower case; a shorter text is one
    shingle. Two documents link when their shared shingles are at least `similar_percent` of all that either has.
    Documents without words link with none. Returns the id, `n_shingles` and `component_id` for every row.
    """
    profiles, links = similar_sets(
        documents,
        id_column=id_column,
        text_column=text_column,
        shingle_words=shingle_words,
        similar_percent=similar_percent,
    )
    components = component_ids(links)
    named = profiles.join(components.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set")
    )
    smallest = named.where("set is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "component", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return near_copy_components(documents, shingle_words=3, similar_percent=90)
