"""Streaming ingest that writes each message id once: the first-loaded copy.

The written table is all that the ingest needs to remember.  Each micro-batch
is reduced to one copy per id, the one with the earliest load day (NULL
counting as latest), and ids that the table already holds are dropped.  With
the log arriving in load-day order that leaves the first-loaded copies.  Each
batch's new rows are staged and renamed to ``batch_id=<n>``, so a replayed
batch after a restart neither loses nor repeats an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.audits import DEDUPE_MESSAGES_SQL, first_loaded_copies
from tidemark.schema import MESSAGE_COLUMNS, MESSAGE_LOG_SCHEMA
from tidemark.sinks.merge import add_batch, read_batches
from tidemark.streaming.reports import checkpoint_of, log_stream
from tidemark.workspace import fresh_path


def _unwritten(batch: DataFrame, output: str) -> DataFrame:
    """The first-loaded copy of each of the batch's ids that ``output`` lacks."""
    first = first_loaded_copies(batch).select(*MESSAGE_COLUMNS)
    written = read_deduplicated(batch.sparkSession, output).select(F.col("message_sid").alias("written_sid"))
    return first.join(written, F.col("message_sid").eqNullSafe(F.col("written_sid")), "left_anti")


def ingest_deduplicated(stream: DataFrame, output: str, checkpoint: str, until_done: bool = True):
    """Append each message id's first-loaded copy to ``output`` exactly once."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        add_batch(_unwritten(batch, output), output, batch_id)

    writer = stream.writeStream.foreachBatch(commit)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if until_done else writer
    handle = writer.start()
    if until_done:
        handle.awaitTermination()
    return handle


def read_deduplicated(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, output, MESSAGE_LOG_SCHEMA)


def stream_ingest_dedupe(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The stored log streamed through the deduplicating ingest; returns the written table."""
    output = output or fresh_path(spark, "deduplicated_log")
    stream = log_stream(spark, tables_dir)
    ingest_deduplicated(stream, output, checkpoint_of(output))
    return read_deduplicated(spark, output)


# Equal to the batch dedupe: one copy per id, earliest load day first.
STREAM_INGEST_DEDUPE_SQL = DEDUPE_MESSAGES_SQL
