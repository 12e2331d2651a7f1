"""Text quality by pairwise ranking, after Bradley and Terry.

Each document has a strength, linear in simple features of its text. In a pair of a good and a bad document the
good one wins with the logistic probability of the difference in strength; the weights maximise that over pairs that
take in every labelled document. The quantile of all their strengths that the share of bad labels names then parts bad
from good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import map_columns, settle, small_batches
from tidemark.llm.words import AS_WRITTEN, PIECE_BYTES, distinct, fold, word_hashes

#: Labelled texts that one task pairs with each other, on average.
TEXTS_PER_TASK = 20_000
#: What tasks find is summed in pieces of so many numbers.
PIECE_NUMBERS = 1024
#: Newton steps at most; the search ends earlier once the weights hardly move.
STEPS = 25
_PENALTY = 1e-3


def features(text: str | None) -> np.ndarray:
    """Shares of the 128 ASCII characters and of other bytes, and how words repeat and are made."""
    folded = fold(text, AS_WRITTEN)
    shares = np.zeros(128)
    other = 0
    for begin in range(0, len(folded), PIECE_BYTES):
        uses = np.bincount(np.frombuffer(folded[begin : begin + PIECE_BYTES], np.uint8), minlength=256)
        shares += uses[:128]
        other += uses[128:].sum()
    length = max(1, len(folded))
    hashes, starts, ends = word_hashes(folded)
    words = max(1, len(hashes))
    lower, upper = shares[97:123].sum(), shares[65:91].sum()
    digits, blanks = shares[48:58].sum(), shares[32]
    marks = shares.sum() - lower - upper - digits - blanks
    same_as_last = float((hashes[1:] == hashes[:-1]).sum()) if len(hashes) else 0.0
    lengths = ends - starts
    made = [
        other / length,
        upper / max(1, upper + lower),
        digits / length,
        marks / length,
        marks / words,
        len(distinct(hashes)) / words,
        len(distinct(hashes)) / words**0.8,
        same_as_last / words,
        np.log1p(words),
        lengths.mean() if len(lengths) else 0.0,
        lengths.std() if len(lengths) else 0.0,
        float((lengths == 1).mean()) if len(lengths) else 0.0,
    ]
    return np.concatenate((np.sqrt(shares / length), made))


@dataclass(frozen=True)
class QualityModel:
    """Feature scales and weights, the strength that parts bad from good, and the steepness of the score."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    border: float

    def strengths(self, rows: np.ndarray) -> np.ndarray:
        return np.clip((rows - self.middle) / self.spread, -8, 8) @ self.weights

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.strengths(rows) - self.border, -30, 30)))


def _per_task(rows: DataFrame, function: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum what `function` makes of the features and labels of each partition, in a fixed order.

    A result is as long as the square of the number of features. It is cut into pieces that are summed by tasks, so
    that a single sum reaches the driver, however many partitions there are.
    """

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [frame for frame in frames if len(frame)]
        if found:
            part = pd.concat(found)
            result = function(_matrix(part["row"]), part["good"].to_numpy(bool))
            begins = range(0, len(result), PIECE_NUMBERS)
            numbers = [result[begin : begin + PIECE_NUMBERS].tobytes() for begin in begins]
            yield pd.DataFrame({"begin": begins, "part": TaskContext.get().partitionId(), "numbers": numbers})

    def summed(alike: pd.DataFrame) -> pd.DataFrame:
        numbers = alike.sort_values("part")["numbers"]
        total = np.sum([np.frombuffer(piece) for piece in numbers], axis=0)
        return pd.DataFrame({"begin": alike["begin"][:1], "numbers": [total.tobytes()]})

    cut = rows.mapInPandas(pieces, "begin int, part int, numbers binary")
    sums = cut.groupBy("begin").applyInPandas(summed, "begin int, numbers binary").collect()
    return np.concatenate([np.frombuffer(numbers) for _, numbers in sorted(sums)])


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1).astype(float)


def fit_pairs(rows: DataFrame) -> QualityModel:
    """Learn from pairs of a good and a bad row; without both kinds, every text scores one half.

    `rows` hold features as float32 bytes in `row`, and `good`. Every row is in at least one pair: within a partition
    the rarer kind takes turns, and where it is missing, its mean over all rows stands in.
    """

    def moments(row: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.concatenate(([len(row), good.sum()], row[good].sum(axis=0), row[~good].sum(axis=0), (row**2).sum(axis=0)))

    sums = _per_task(rows, moments)
    (count, n_good), (of_good, of_bad, squares) = sums[:2], sums[2:].reshape(3, -1)
    middle = (of_good + of_bad) / count
    spread = np.sqrt(np.maximum(squares / count - middle**2, 0)) + 1e-3
    if n_good in (0, count):
        return QualityModel(middle, spread, np.zeros(len(middle)), 0.0)
    means = [np.clip((total / n - middle) / spread, -8, 8) for total, n in ((of_good, n_good), (of_bad, count - n_good))]

    def slopes(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        def of_task(row: np.ndarray, good: np.ndarray) -> np.ndarray:
            scaled = np.clip((row - middle) / spread, -8, 8)
            kinds = [scaled[kind] if kind.any() else mean[None] for kind, mean in zip((good, ~good), means)]
            pairs = np.arange(max(map(len, kinds)))
            ahead = kinds[0][pairs % len(kinds[0])] - kinds[1][pairs % len(kinds[1])]
            lead = ahead @ weights
            loses = 1 / (1 + np.exp(np.clip(lead, -30, 30)))
            curve = (ahead * (loses * (1 - loses))[:, None]).T @ ahead
            return np.concatenate(([len(pairs), -np.logaddexp(0, -lead).sum()], ahead.T @ loses, curve.ravel()))

        found = _per_task(rows, of_task)
        slope, curve = found[2 : 2 + len(weights)] / found[0], found[2 + len(weights) :].reshape(len(weights), -1) / found[0]
        value = found[1] / found[0] - _PENALTY / 2 * weights @ weights
        return value, slope - _PENALTY * weights, curve + _PENALTY * np.eye(len(weights))

    weights, best, step = np.zeros(len(middle)), -np.inf, np.zeros(len(middle))
    for _ in range(STEPS):
        value, slope, curve = slopes(weights + step)
        if value < best:
            step = step / 4
            continue
        weights, best, step = weights + step, value, np.linalg.solve(curve, slope)
        if slope @ step < 1e-7:
            break
    return QualityModel(middle, spread, weights, _border(rows, QualityModel(middle, spread, weights, 0.0), int(count - n_good)))


def _border(rows: DataFrame, model: QualityModel, n_bad: int) -> float:
    """The middle between the strengths of rank `n_bad` and the next, of all rows."""

    def strengths(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"strength": model.strengths(_matrix(frame["row"]))})

    ranked = rows.mapInPandas(strengths, "strength double").orderBy("strength").rdd.zipWithIndex()
    return float(np.mean([row["strength"] for row, _ in ranked.filter(lambda one: one[1] in (n_bad - 1, n_bad)).collect()]))


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """A model from the `text` of `documents` and the `quality` of `labels` (1 good, 0 bad), which share `doc_id`.

    It learns from every labelled text. Features meet the labels, so no text is shuffled. None without labelled texts.
    """

    def measured(keys: list, texts: list) -> Iterator[dict]:
        yield {"doc_id": keys, "row": [features(text).astype(np.float32).tobytes() for text in texts]}

    known = labels.where("quality is not null").select("doc_id", (F.col("quality") == 1).alias("good"))
    count = known.count()
    if not count:
        return None
    key = documents.schema["doc_id"].dataType.simpleString()
    rows = map_columns(documents.select("doc_id", "text"), measured, f"doc_id {key}, row binary").join(known, "doc_id")
    # The same rows meet in every run, whatever order they are read in.
    dealt = rows.repartition(-(-count // TEXTS_PER_TASK), "doc_id").sortWithinPartitions("doc_id", "good", "row")
    dealt = settle(dealt.select("good", "row"))
    return None if dealt.isEmpty() else fit_pairs(dealt)


def quality_score(model: QualityModel | None, text: Column) -> Column:
    """A text's score from 0 to 1: higher for better texts, 0.5 at the border between good and bad.

    Null counts as an empty text. Without a model, every score is 0.5.
    """
    small_batches(SparkSession.active())
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if shared.value is None or not len(texts):
            return pd.Series(np.full(len(texts), 0.5))
        return pd.Series(shared.value.scores(np.array([features(text) for text in texts])))

    return score(text)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The quality of every document, learned from the labels of two thirds of them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    score = quality_score(fit_quality(documents, labels.where(~held_out)), F.col("text"))
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))
