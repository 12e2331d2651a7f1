"""The whole corpus pipeline on documents made up for the test, with columns named like those it adds inside."""

import random

import corpus_pipeline

CLASHING = ("target", "mix", "cut", "repeat", "source_size", "hit", "hit_id", "hit_text", "plan", "passes", "copies", "shard")


def test_all_stages_on_odd_documents(spark, scratch):
    draw = random.Random(15)
    words = [f"word{number}" for number in range(2000)]

    def text(count):
        return " ".join(draw.choices(words, k=count))

    passage = text(30)
    texts = [text(80) for _ in range(60)]
    texts[7] = texts[3]
    texts[8] = f"{texts[4]} and more"
    texts[9] = f"{text(20)} {passage} {text(20)}"
    rows = [(key, one, "en", "ab"[key % 2], len(one)) for key, one in enumerate(texts)]
    rows += [(60, None, None, None, None), (61, "", "en", "a", 0), (None, text(50), "en", None, 1)]
    columns = "doc_id bigint, text string, lang string, source string, n_chars int"
    documents = spark.createDataFrame(rows, columns)
    documents = documents.selectExpr("*", *(f"'kept' AS {name}" for name in CLASHING))
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", passage), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    no_labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    no_labels.write.parquet(f"{scratch}/labels.parquet")

    found = corpus_pipeline.run(spark, scratch)
    assert found.columns == documents.columns
    result = found.collect()
    kept = {row["doc_id"] for row in result}
    assert kept == {key for key, *_ in rows} - {7, 8, 9}
    assert all(row["target"] == row["mix"] == row["hit_id"] == "kept" and 0 <= row["shard"] < 16 for row in result)

    documents.limit(0).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
