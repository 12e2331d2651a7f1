"""Learned operators by held-out accuracy, and rankings, mixes and shards by their rules. Rows are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tidemark.llm.language import document_languages, predict_languages
from corpus_pipeline import mix_sources
from tidemark.llm.mixing import water_fill, with_copies
from tidemark.llm.quality import _per_task, document_quality, fit_quality, quality_score
from tidemark.llm.sharding import shard_slots, with_shards
from tidemark.llm.top_matches import _within_reach, top_matches


def test_languages_of_held_out_documents(spark):
    found = document_languages(spark, tables("sf0.01")).where("held_out")
    known = spark.read.parquet(tables("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    share = found.join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert share > 0.97


def test_languages_without_labels_or_letters_are_undetermined(spark):
    rows = spark.createDataFrame([(1, "text"), (2, None), (3, "12 3")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "id bigint, text string, lang string")
    assert {tuple(row) for row in predict_languages(rows, none).collect()} == {(key, "und", 0.0) for key in (1, 2, 3)}


def test_quality_of_held_out_documents(spark):
    found = document_quality(spark, tables("sf0.01")).where("held_out")
    labels = spark.read.parquet(tables("sf0.01") + "/labels.parquet").select("doc_id", "quality")
    share = found.join(labels, "doc_id").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0]
    assert share > 0.95
    unknown = spark.createDataFrame([("a",), (None,)], "text string").select(quality_score(None, F.col("text")))
    assert [row[0] for row in unknown.collect()] == [0.5, 0.5]


def test_quality_learns_only_from_labels_of_given_documents(spark):
    rows = [(key, "Good words in a row." if key % 2 else None, "x") for key in range(40)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, quality string")
    labels = spark.createDataFrame([(key, key % 2) for key in range(30)] + [(31, None), (99, 1)], "doc_id bigint, quality int")
    model = fit_quality(texts, labels)
    scores = {row[0] for row in texts.select(quality_score(model, F.col("text")) > 0.5, "doc_id").where("doc_id % 2 = 1").collect()}
    assert scores == {True}
    assert fit_quality(texts, labels.where("doc_id > 30")) is None
    assert fit_quality(texts.limit(0), labels) is None


@pytest.mark.parametrize("scale", [1.0, 2.0**26])
def test_top_matches_equal_brute_force_with_ties(spark, scale):
    draw = np.random.default_rng(2)
    vectors = np.vstack((draw.integers(-9, 9, (300, 6)), np.tile(draw.integers(-9, 9, 6), (40, 1)))) * int(scale)
    rows = spark.createDataFrame(
        [(key, [float(x) for x in vector]) for key, vector in enumerate(vectors.tolist())], "id bigint, vector array<double>"
    )
    found = top_matches(rows, rows.where("id % 20 = 0"), 5).collect()
    expected = set()
    for query in range(0, len(vectors), 20):
        scores = vectors @ vectors[query]
        others = sorted((key for key in range(len(vectors)) if key != query), key=lambda key: (-scores[key], key))[:5]
        expected |= {(query, rank, key, int(scores[key])) for rank, key in enumerate(others, 1)}
    assert {tuple(row) for row in found} == expected


def test_empty_vectors_take_no_part_in_a_search(spark):
    rows = spark.createDataFrame([(1, [1.0]), (2, []), (3, [2.0]), (4, None)], "id bigint, vector array<double>")
    assert [tuple(row) for row in top_matches(rows, rows.where("id < 3"), 5).collect()] == [(1, 1, 3, 2)]
    assert top_matches(rows.limit(0), rows, 5).collect() == []


def test_a_cutoff_leaves_most_candidates_unscored():
    draw = np.random.default_rng(5)
    query = draw.integers(-99, 99, 32).astype(float)
    candidates = np.vstack((draw.integers(-9, 9, (990, 32)), query * 0.5 + draw.integers(-9, 9, (10, 32)))).round()
    scores = candidates @ query
    reach = np.linalg.norm(query[16:]) * np.linalg.norm(candidates[:, 16:], axis=1)
    cutoff = np.sort(scores)[-5]
    entries = _within_reach(candidates[:, :16] @ query[:16], reach, cutoff)
    assert set(np.flatnonzero(scores >= cutoff)) <= set(entries) and len(entries) < 100


def test_water_fill_stops_sources_at_their_limit():
    filled = water_fill(np.array([10.0, 100.0, 100.0, 0.0]), np.array([3.0, 1.0, 2.0, 3.0]), 240.0, 2.0)
    assert np.allclose(filled, [20.0, 220 / 3, 440 / 3, 0.0])
    assert np.allclose(water_fill(np.array([10.0]), np.array([1.0]), 99.0, 2.0), [20.0])


def test_water_fill_keeps_large_sources_whole_and_repeats_the_others():
    sizes, weights = np.array([700.0, 100.0, 200.0, 0.0]), np.array([1.0, 1.0, 1.0, 1.0])
    assert np.allclose(water_fill(sizes, weights, 1200.0, 2.0, 1.0), [700, 200, 300, 0])
    assert np.allclose(water_fill(sizes, weights, 1500.0, 2.0, 1.0), [700, 200, 400, 0])


def test_only_sources_below_their_share_are_repeated(spark):
    rows = [(key, "a" if key < 150 else "b" if key < 850 else "c", "one two") for key in range(1000)]
    docs = spark.createDataFrame([*rows, (1000, "d", "")], "doc_id bigint, source string, text string")
    found = mix_sources(spark, docs, "").groupBy("source").count().collect()
    assert {row[0]: row[1] for row in found} == {"a": 300, "b": 700, "c": 300, "d": 1}


def documents(spark, count):
    draw = random.Random(8)
    rows = [(key, draw.choice(["a", "b", "c", None]), "word " * draw.randint(0, 60), 1) for key in range(count)]
    return spark.createDataFrame([*rows, (count, "a", None, 1)], "doc_id bigint, source string, text string, size int")


def test_mix_comes_near_its_targets_and_repeats(spark):
    mixed = with_copies(documents(spark, 4000)).select("*", "mix.*").withColumn("words", F.size(F.expr("split(trim(text), ' ')")))
    words = F.when(F.length("text") > 0, F.col("words")).otherwise(0)
    found = mixed.groupBy("source").agg(F.sum(words * F.col("copies")).alias("taken"), F.max("target").alias("target"))
    assert all(abs(row["taken"] - row["target"]) <= 60 for row in found.collect())
    assert mixed.where("copies > 2").count() == 0
    assert mixed.select("doc_id", "copies").exceptAll(mixed.repartition(5).select("doc_id", "copies")).count() == 0
    assert with_copies(documents(spark, 10).limit(0)).count() == 0


def test_few_documents_of_very_different_sizes_meet_their_targets(spark):
    draw = random.Random(3)
    sizes = [3000, 2500, *(draw.randint(1, 400) for _ in range(60))]
    rows = [(key, "ab"[key % 2], "word " * size, size) for key, size in enumerate(sizes)] + [(7, "a", "word", 1)] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, words bigint")
    mixed = with_copies(docs, total_share=1.3).select("source", "words", "mix.*").groupBy("source")
    found = mixed.agg(F.sum(F.col("words") * F.col("copies")).alias("taken"), F.max("target").alias("target"))
    assert all(abs(row["taken"] - row["target"]) <= 0.01 * row["target"] for row in found.collect())


def test_few_documents_fill_shards_evenly(spark):
    draw = random.Random(5)
    sizes = [9000, 8000, *(draw.randint(1, 2000) for _ in range(600))]
    docs = spark.createDataFrame([(key, "x" * size) for key, size in enumerate(sizes)], "doc_id bigint, text string")
    found = shard_slots(docs).groupBy("shard").agg(F.sum("size"), F.count("*"), F.countDistinct("slot"), F.max("slot")).collect()
    assert len(found) == 16 and all(row[2] == row[3] == row[4] + 1 for row in found)
    assert max(row[1] for row in found) - min(row[1] for row in found) < 0.01 * sum(sizes) / 16


def test_shards_are_even_and_slots_gapless(spark):
    rows = documents(spark, 4000)
    found = shard_slots(rows).groupBy("shard").agg(F.sum("size"), F.count("*"), F.max("slot"), F.countDistinct("slot"))
    found = found.collect()
    assert len(found) == 16
    assert max(row[1] for row in found) - min(row[1] for row in found) <= 2 * 301
    assert all(row[3] + 1 == row[2] == row[4] for row in found)
    assert with_shards(rows).columns == [*rows.columns, "shard"]
    assert shard_slots(rows.limit(0)).count() == with_shards(rows.limit(0)).count() == 0


def test_quality_border_counts_every_label(spark):
    """Made-up texts of random letters, where bad ones have more blanks; the kinds overlap."""
    draws = random.Random(5)
    rows = []
    for key in range(12_000):
        good = key % 4 > 0
        letters = ("abcdefgh" if good else "abcdef  ") + "xyz "
        rows.append((key, "".join(draws.choices(letters, k=30)) + str(key), int(good)))
    known = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = fit_quality(known.select("doc_id", "text"), known.select("doc_id", "quality"))
    assert known.where(quality_score(model, F.col("text")) >= 0.5).count() == 9000


def test_quality_sums_reach_the_driver_once_however_many_tasks_there_are(spark, monkeypatch):
    rows = spark.createDataFrame(
        [(np.array([number, 1], np.float32).tobytes(), True) for number in range(40)], "row binary, good boolean"
    )
    received, collect = [], type(rows).collect
    monkeypatch.setattr(type(rows), "collect", lambda frame: received.append(collect(frame)) or received[-1])
    for tasks in (1, 8):
        sums = _per_task(rows.repartition(tasks), lambda row, good: np.concatenate((row.sum(axis=0), np.ones(3000))))
        assert sums[:2].tolist() == [780, 40] and len(sums) == 3002
    assert len(received[0]) == len(received[1])
