"""A training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the documents that the one before it kept. What it returns is written as Parquet to the shared
folder and read again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import contaminated_spans, unnamed_text
from tidemark.llm.mixing import with_copies
from tidemark.llm.near_copies import near_copy_components
from tidemark.llm.quality import fit_quality, quality_score
from tidemark.llm.sharding import with_shards
from tidemark.llm.texts import settle_small, unused_name
from tidemark.workspace import fresh_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking, learned from the labelled ones, places below the border."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_quality(docs, labels)
    return docs.where(quality_score(model, F.col("text")) >= 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-copies, keep the document with the smallest id. Rows that share an id stay together."""
    dropped = near_copy_components(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(settle_small(dropped), "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, also those without an id."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    _, spans = contaminated_spans(docs, benchmark)
    hit = unused_name(docs, "hit")
    dropped = settle_small(spans.select("doc_id", "unnamed_text").distinct().select(F.struct("*").alias(hit)))
    same_id = F.col("doc_id").eqNullSafe(F.col(hit)["doc_id"])
    same_text = unnamed_text("doc_id", "text").eqNullSafe(F.col(hit)["unnamed_text"])
    return docs.join(dropped, same_id & same_text, "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and up to half as many words again as repeats that bring the sources near their weights.

    Sources above their share of the finished corpus stay whole and get no repeats, which are further rows.
    """
    mix = unused_name(docs, "mix")
    mixed = with_copies(docs, total_share=1.5, max_epochs=2.0, whole_epochs=1, mix_column=mix)
    repeats = F.explode(F.sequence(F.lit(1).cast("long"), F.col(mix)["copies"])).alias(mix)
    return mixed.select(*docs.columns, repeats).drop(mix)


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard, in place of an earlier column of that name."""
    return with_shards(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The finished corpus: all columns of the documents, and a `shard` from 0 to 15."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
