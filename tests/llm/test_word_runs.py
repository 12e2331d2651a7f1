"""Runs of periodic words against brute force. All texts are made up for the tests."""

import random

import numpy as np

from tidemark.llm.word_runs import periodic_runs, runs_of
from tidemark.llm.words import mix


def expected_runs(words, least_words):
    """Try every start and period."""
    found = {}
    for start in range(len(words)):
        for period in range(1, (len(words) - start) // 2 + 1):
            if start and words[start - 1] == words[start - 1 + period]:
                continue
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least_words, 2 * period):
                # Several periods can give one stretch: the smallest is its own.
                found.setdefault((start, end - start), period)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def made_up_words(draw):
    words = [draw.randint(1, draw.choice([1, 2, 3, 5])) for _ in range(draw.randint(0, 60))]
    if words and draw.random() < 0.6:
        start = draw.randrange(len(words))
        period = draw.randint(1, len(words) - start)
        words = words[:start] + [words[start + at % period] for at in range(len(words) - start)]
    return words


def test_runs_equal_brute_force():
    draw = random.Random(13)
    for _ in range(1500):
        words, least_words = made_up_words(draw), draw.choice([2, 3, 5, 12, 13])
        assert runs_of(mix(np.array(words, np.uint64)), least_words) == expected_runs(words, least_words)


def test_texts_keep_the_first_period_of_each_run(spark):
    draw = random.Random(14)
    texts = [" ".join(f"w{word}" for word in made_up_words(draw)) for _ in range(80)]
    texts += [None, "", " \t\r\n", "a " * 11, "a " * 12, "É é b\n" * 6, "one two three four five\t" * 8000, "w" * 50_000]
    rows = [*enumerate(texts), (3, "b " * 20), (None, "c " * 20)]
    expected = []
    for document, text in rows:
        words = (text or "").encode().split()
        # The long text repeats one sentence: no need to try all its stretches.
        runs = [(0, 40_000, 5)] if len(words) == 40_000 else expected_runs(words, 12)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        kept = b" ".join(word for at, word in enumerate(words) if at not in gone).decode()
        expected.append((document, runs, kept))
    documents = spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, runs int")
    found = [(row["doc_id"], [tuple(run) for run in row["runs"]], row["collapsed"]) for row in periodic_runs(documents).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert periodic_runs(documents.limit(0)).collect() == []
