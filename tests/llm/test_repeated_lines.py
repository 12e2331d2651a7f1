"""Shared lines against brute force. All texts are made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import repeated_lines
from tidemark.llm.perfect_hash import PerfectHash
from tidemark.llm.repeated_lines import line_index, line_places, shared_lines, without_shared_lines


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 70_000])
def test_perfect_hash_gives_every_key_its_own_slot(size):
    keys = np.unique(np.random.default_rng(size).integers(0, 2**63, size, dtype=np.uint64))
    restored = PerfectHash(PerfectHash.of(keys).bits)
    assert restored.size == len(keys)
    assert np.array_equal(np.sort(restored.slots(keys)), np.arange(len(keys)))
    with pytest.raises(ValueError):
        PerfectHash.of(np.array([3, 3], np.uint64))


def made_up_documents():
    draw = random.Random(12)
    lines = [f"Line {number} of the shared pool" for number in range(60)] + ["short line", "", "   "]
    texts = ["\n".join([*draw.choices(lines, k=draw.randint(0, 9)), f"own line of document {key}"]) for key in range(150)]
    texts += ["SUBSCRIBE to our letter now\n" * 3, "\tsubscribe to our letter NOW ", "Subscribe to our letter now"]
    texts += ["Éa subscribe to the letter", "éa subscribe to the letter", "x" * 19, "x" * 19, "x" * 19, "é" * 20] + ["é" * 20] * 2
    texts += ["", None, "\n", "y" * 100_000, "y" * 100_000, "y" * 100_000 + "\r"]
    return [*enumerate(texts), (3, texts[4]), (3, texts[4]), (-7, texts[5]), (None, texts[6])]


def expected_lines(documents):
    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    holders = {}
    for document, text in documents:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20 and document is not None:
                holders.setdefault(key(line), set()).add(document)
    for document, text in documents:
        lines = (text or "").split("\n")
        shared = [holders.get(key(line), ()) for line in lines]
        kept = [
            line
            for line, ids in zip(lines, shared, strict=True)
            if document is None or len(ids) < 3 or document == max(ids)
        ]
        yield document, len(lines), len(lines) - len(kept), "\n".join(kept)


def ordered(rows):
    return sorted(map(tuple, rows), key=lambda row: (row[0] is None, row))


@pytest.mark.parametrize("everywhere_share", [repeated_lines.EVERYWHERE_SHARE, 1 / 60, 1])
def test_shared_lines_equal_brute_force(spark, monkeypatch, everywhere_share):
    """With lines looked up in every task, in their shards only, and both."""
    monkeypatch.setattr(repeated_lines, "EVERYWHERE_SHARE", everywhere_share)
    rows = made_up_documents()
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumns(
        {"line": F.lit(1), "id": F.lit("x"), "dropped": F.lit(2), "changes": F.lit(3)}
    )
    assert ordered(without_shared_lines(documents).collect()) == ordered(expected_lines(rows))


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert without_shared_lines(none).collect() == []


def test_index_holds_each_shared_line_once(spark):
    documents = spark.createDataFrame(made_up_documents(), "doc_id bigint, text string")
    lines = shared_lines(line_places(documents, "doc_id", "text", 20), 2)
    rows = line_index(lines, 3).collect()
    assert {row["shard"] for row in rows} == {0, 1, 2}
    assert sum(len(row["counts"]) // 4 for row in rows) == lines.count()
