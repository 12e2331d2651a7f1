"""Tables that a stream adds to, batch by batch.

Each micro-batch adds its own rows under ``batch_id=<n>``: they are staged and
renamed into place, so a batch replayed after a restart finds its folder and
adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.sinks import files
from tidemark.workspace import fresh_name


def add_batch(rows: DataFrame, folder: str, batch_id: int) -> str:
    """Write a micro-batch's rows once, however often the batch is run; returns their path.

    The rows of a batch that is already there are still computed: a stream with state must see each batch consumed.
    """
    spark = rows.sparkSession
    final = f"{folder}/batch_id={batch_id}"
    if files.exists(spark, final):
        rows.write.format("noop").mode("overwrite").save()
    else:
        staging = f"{folder}/_staging/{batch_id}-{fresh_name('b')}"
        rows.write.parquet(staging)
        files.rename(spark, staging, final)
    return final


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches so far, in ``schema`` order."""
    if not files.list_names(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.names)
