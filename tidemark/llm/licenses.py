"""Scan documents for licences with ordered signature rules.

A rule's pattern is tried only on texts that hold its keywords. Rules are ordered by priority: a sentence of the
licence itself, then a notice that names it, then the bare name. A detection that lies inside one of a stronger
rule, or of an equally strong and longer one, is suppressed. Base phrases are reported wherever they stand.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.license_rules import BASE_PHRASES, NAME_SCORE, NAMES, NOTICES, TEXT_SCORE, TEXTS
from tidemark.llm.texts import map_columns
from tidemark.llm.words import LETTERS_DIGITS, fold

_DETECTIONS = "array<struct<label: string, base: boolean, first_word: bigint, past_word: bigint, score: double>>"


@dataclass(frozen=True)
class Rule:
    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]
    priority: int
    score: float
    base: bool = False


def _whole_words(pattern: str) -> re.Pattern[bytes]:
    return re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode())


def _lines(table: str) -> Iterator[list[str]]:
    for line in table.strip().splitlines():
        yield [part.strip() for part in line.split("|", 2)]


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, the strongest first."""
    found = [
        Rule(label, (phrase.encode(),), _whole_words(phrase), 0, NAME_SCORE, base=True)
        for phrase, label in BASE_PHRASES.items()
    ]
    found += [Rule(label, (key.encode(),), _whole_words(text), 1, TEXT_SCORE) for label, key, text in _lines(TEXTS)]
    for priority, (word, opening, score) in enumerate(NOTICES, 2):
        found += [
            Rule(label, (word.encode(), key.encode()), _whole_words(f"{opening}(?:{name})"), priority, score)
            for label, key, name in _lines(NAMES)
        ]
    found += [Rule(label, (key.encode(),), _whole_words(name), 9, NAME_SCORE) for label, key, name in _lines(NAMES)]
    return tuple(found)


@cache
def keywords() -> frozenset[bytes]:
    return frozenset(keyword for rule in rules() for keyword in rule.keywords)


class Spans:
    """Spans of a text that answer whether one of them contains another, in a search instead of a pass.

    Only spans outside all others are kept. In the order of their starts, their ends rise as well.
    """

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def contain(self, start: int, end: int) -> bool:
        place = bisect_right(self.starts, start)
        return place > 0 and self.ends[place - 1] >= end

    def add(self, start: int, end: int) -> None:
        """Add a span that none of the others contains."""
        inside = slice(bisect_left(self.starts, start), bisect_right(self.ends, end))
        self.starts[inside], self.ends[inside] = [start], [end]


def detect(text: str | None) -> tuple[int, list[dict]]:
    """The number of words, and the detections that no other one suppresses, in the order of their places."""
    words = fold(text, LETTERS_DIGITS).split()
    plain = b" ".join(words)
    present = {keyword for keyword in keywords() if keyword in plain}
    raw = [
        (rule.priority, match.start() - match.end(), match.start(), rule)
        for rule in rules()
        if present.issuperset(rule.keywords)
        for match in rule.pattern.finditer(plain)
    ]
    raw.sort(key=lambda found: found[:3])
    kept, spans = [], Spans()
    for _, length, start, rule in raw:
        end = start - length
        contained = spans.contain(start, end)
        if rule.base or not contained:
            kept.append((start, end, rule))
        if not (rule.base or contained):
            spans.add(start, end)
    kept.sort(key=lambda found: (found[0], found[1], found[2].label))
    detections, word, at = [], 0, 0
    for start, end, rule in kept:
        word, at = word + plain.count(b" ", at, start), start
        past = word + plain.count(b" ", start, end) + 1
        detections.append(
            {"label": rule.label, "base": rule.base, "first_word": word, "past_word": past, "score": rule.score}
        )
    return len(words), detections


def license_detections(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, `n_words` and `detections` of every row; null and empty texts have none.

    A detection has its label, its span of words, the rule's score, and whether it is a base phrase.
    """

    def scan(ids: list, texts: list) -> Iterator[dict]:
        counts, found = zip(*map(detect, texts), strict=True) if texts else ([], [])
        yield {"id": ids, "n_words": counts, "detections": found}

    id_type = documents.schema[id_column].dataType.simpleString()
    scanned = map_columns(
        documents.select(id_column, text_column), scan, f"id {id_type}, n_words bigint, detections {_DETECTIONS}"
    )
    return scanned.withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that every document names, and where its base phrases stand."""
    found = license_detections(spark.read.parquet(f"{tables}/documents.parquet"))
    labels = "array_join(array_sort(array_distinct({}.label)), ',')"
    return found.withColumn("base", F.expr("filter(detections, found -> found.base)")).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.expr("array_min(base.first_word)").alias("first_word"),
        F.expr("array_max(base.first_word)").alias("last_word"),
        F.expr(labels.format("base")).alias("base_labels"),
        F.expr(labels.format("detections")).alias("labels"),
        F.coalesce(F.expr("array_max(detections.score)"), F.lit(0.0)).alias("score"),
    )
