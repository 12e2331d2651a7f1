"""Language identification: multinomial naive Bayes over hashed character n-grams.

A bounded, evenly spread sample of labelled texts gives the n-gram counts per language. Their log-probabilities
form one matrix, n-gram slots by languages, which is broadcast. A text's scores are the sums of the matrix rows
that its n-grams select.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import map_columns
from tidemark.llm.words import PIECE_BYTES

SLOTS = 1 << 15
GRAM_CHARACTERS = 3
#: Labelled texts to learn from, per language, on average.
TEXTS_PER_LANGUAGE = 4000
UNKNOWN = "und"


def gram_slots(text: str) -> np.ndarray:
    """Slots of a text's character trigrams, in lower case and with a blank at either end."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    grams = points[: len(points) - GRAM_CHARACTERS + 1]
    for step in range(1, GRAM_CHARACTERS):
        grams = grams * np.uint32(0x01000193) + points[step : len(points) - GRAM_CHARACTERS + 1 + step]
    return (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOTS.bit_length() + 1)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, log-probabilities (slots by languages) and log-shares from rows of `id`, `text` and `lang`."""
    known = labelled.where("text is not null and lang is not null")
    shares = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(shares)
    counts = np.ones((SLOTS, len(languages)))
    if languages:
        rates = F.create_map(*(F.lit(x) for lang in languages for x in (lang, TEXTS_PER_LANGUAGE / shares[lang])))
        draw = F.pmod(F.xxhash64(F.lit(11), "id"), F.lit(1 << 30)) / float(1 << 30)

        def slot_counts(langs: list, texts: list) -> Iterator[dict]:
            own = np.zeros((len(languages), SLOTS), np.int64)
            for lang, text in zip(langs, texts, strict=True):
                own[languages.index(lang)] += np.bincount(gram_slots(text), minlength=SLOTS)
            lang, slot = np.nonzero(own)
            yield {"lang": lang, "slot": slot, "uses": own[lang, slot]}

        sample = known.where(draw < F.element_at(rates, F.col("lang"))).select("lang", "text")
        uses = map_columns(sample, slot_counts, "lang int, slot int, uses bigint").groupBy("lang", "slot")
        for lang, slot, count in uses.agg(F.sum("uses")).collect():
            counts[slot, lang] += count
    prior = np.log(np.array([shares[lang] for lang in languages], np.float64))
    return languages, np.log(counts / counts.sum(axis=0)), prior


def predict_languages(
    documents: DataFrame, labelled: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The id, `lang_pred` and `score` (the language's probability) of every row.

    `labelled` has `id`, `text` and `lang`. A text that is null or has no letter is `und` with score 0, and so is
    every text if there is nothing to learn from.
    """
    languages, matrix, prior = fit_languages(labelled)
    model = documents.sparkSession.sparkContext.broadcast((languages, matrix, prior))

    def predict(ids: list, texts: list) -> Iterator[dict]:
        languages, matrix, prior = model.value
        names, scores = [], []
        for text in texts:
            if not languages or not has_letter(text):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = prior.copy()
            for begin in range(0, len(text), PIECE_BYTES):
                total += matrix[gram_slots(text[begin : begin + PIECE_BYTES])].sum(axis=0)
            best = int(np.argmax(total))
            names.append(languages[best])
            scores.append(float(1 / np.exp(total - total[best]).sum()))
        yield {"id": ids, "lang_pred": names, "score": scores}

    id_type = documents.schema[id_column].dataType.simpleString()
    found = map_columns(
        documents.select(id_column, text_column), predict, f"id {id_type}, lang_pred string, score double"
    )
    return found.withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labelled = documents.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang")
    return predict_languages(documents, labelled).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
