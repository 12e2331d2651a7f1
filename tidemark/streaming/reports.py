"""Continuously maintained throughput tables over a message-log stream.

Each job is a ``readStream`` of log files whose micro-batches add their own
bucket totals to a folder.  Totals are summed on reading, so the stream keeps
no state, needs no watermark and loses no row, whatever order rows arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.labels import DEFAULT_COUNTRIES
from tidemark.functions.timeparts import bucket_start, event_day
from tidemark.operators.buckets import BUCKET_KEYS, bucket_totals, explode_widths, with_buckets
from tidemark.operators.peaks import daily_peaks
from tidemark.operators.selection import keep_countries
from tidemark.operators.subtotals import partitions_for, subtotal_levels, summed_parts
from tidemark.plans.pipeline import labelled_buckets
from tidemark.plans.reports import DEFAULT_WIDTHS
from tidemark.schema import DIMENSIONS, MESSAGE_LOG_SCHEMA, REPORT_KEYS, TOTAL_COLUMNS
from tidemark.plans.storage import overwrite_report_days, read_report_table
from tidemark.sinks.merge import add_batch, read_batches
from tidemark.sources.tables import marking_absent_columns, require_columns
from tidemark.spec import DEFAULT_GRACE_DAYS, normalize_widths
from tidemark.workspace import fresh_path

BUCKET_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("channel_name", T.StringType()),
        T.StructField("phone_number_type", T.StringType()),
        T.StructField("provider", T.LongType()),
        T.StructField("ingress_egress", T.StringType()),
        T.StructField("m_window", T.IntegerType()),
        T.StructField("date", T.DateType()),
        T.StructField("w_minute", T.TimestampNTZType()),
        T.StructField("in_out", T.StringType()),
    ]
    + [T.StructField(c, T.LongType()) for c in TOTAL_COLUMNS]
)

#: A batch is summed in slices of the day as long as its widest bucket, but of no more seconds than these.
LONGEST_SLICE = 3600


def message_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Log files arriving in ``folder`` as a stream with the declared schema; a file that lacks a column stops it."""
    reader = spark.readStream.schema(marking_absent_columns(MESSAGE_LOG_SCHEMA))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return require_columns(reader.parquet(folder), MESSAGE_LOG_SCHEMA, "message log")


def log_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored message log as a stream, whether it is one file or a folder of files."""
    from tidemark.sinks import files
    from tidemark.sources.tables import table_path

    path = table_path(tables_dir, "message_log")
    if files.is_dir(spark, path):
        return message_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    return message_stream(spark, tables_dir, "message_log.parquet", max_files_per_trigger)


def checkpoint_of(table: str) -> str:
    """Where the stream behind a table keeps its place, so that the next run on the table goes on from there."""
    return f"{table.rstrip('/')}_checkpoint"


def _run(query_writer, checkpoint: str, until_done: bool = True):
    q = query_writer.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if until_done else q
    handle = q.start()
    if until_done:
        handle.awaitTermination()
    return handle


# ---------------------------------------------------------------- bucket totals


def selected_stream(stream: DataFrame, countries=DEFAULT_COUNTRIES) -> DataFrame:
    """Messages that count: of the chosen countries and with an event time."""
    return keep_countries(stream, countries).where(F.col("date_created").isNotNull())


def _batch_totals(batch: DataFrame, widths: Sequence[int], messages: int | None = None) -> DataFrame:
    """A batch's bucket totals. Larger batches take more tasks, not larger ones. ``messages`` is their number, if known.

    Messages are read and shuffled once, by labels and slices of the day, and each width sums them where they are. A
    bucket that reaches into the next slice gets two rows, which are summed on reading like those of other batches.
    """
    widths = normalize_widths(widths)
    messages = batch.count() if messages is None else messages
    partitions = partitions_for(batch.sparkSession, messages * len(widths))
    # Totals only ask whether a message went through a service, so its long id stays behind.
    batch = batch.withColumn("messaging_app_sid", F.when(F.col("messaging_app_sid").isNotNull(), F.lit(True)))
    rows = labelled_buckets(batch, [min(max(widths), LONGEST_SLICE)]).withColumnRenamed("w_minute", "slice")
    rows = rows.withColumn("date_created", bucket_start("date_created", 1))
    rows = rows.repartition(partitions, "slice", "in_out", *DIMENSIONS)
    totals = [bucket_totals(with_buckets(explode_widths(rows, [width])), [*BUCKET_KEYS, "slice"]) for width in widths]
    return reduce(DataFrame.unionByName, totals).select(*BUCKET_TOTALS_SCHEMA.names).coalesce(partitions)


def maintain_bucket_totals(
    rows: DataFrame, table: str, checkpoint: str, widths: Sequence[int] = (60,), until_done: bool = True
):
    """Add each batch's bucket totals to ``table``; ``read_bucket_totals`` sums them."""

    def add(batch: DataFrame, batch_id: int) -> None:
        add_batch(_batch_totals(batch, widths), table, batch_id)

    return _run(rows.writeStream.foreachBatch(add), checkpoint, until_done)


def read_bucket_totals(spark: SparkSession, table: str) -> DataFrame:
    """Totals of everything streamed so far, one row per bucket group."""
    parts = read_batches(spark, table, BUCKET_TOTALS_SCHEMA)
    # A total is NULL only if it is NULL in every batch, as in one pass over all rows.
    return parts.groupBy(*BUCKET_KEYS).agg(*[F.sum(c).alias(c) for c in TOTAL_COLUMNS])


def stream_bucket_totals(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """One-minute bucket totals of the whole log, maintained by a stream."""
    table = table or fresh_path(spark, "stream_bucket_totals")
    stream = selected_stream(log_stream(spark, tables_dir))
    maintain_bucket_totals(stream, table, checkpoint_of(table))
    return read_bucket_totals(spark, table)


# ---------------------------------------------------------------- daily peaks


def totals_folder(table: str) -> str:
    """Where the bucket totals behind a table of daily peaks are kept."""
    return f"{table.rstrip('/')}_bucket_totals"


def maintain_daily_peaks(
    rows: DataFrame, table: str, checkpoint: str, widths: Sequence[int] = DEFAULT_WIDTHS, until_done: bool = True
):
    """Keep the day-partitioned peak table current as rows arrive.

    Each batch adds its bucket totals. The days that it touches are then
    reported again from all totals, so late rows count exactly as if they had
    arrived on time, and a batch replayed after a stop completes its days.
    """
    spark, totals = rows.sparkSession, totals_folder(table)
    bucket = [c for c in BUCKET_KEYS if c not in DIMENSIONS]

    def refresh(batch: DataFrame, batch_id: int) -> None:
        # One row per calendar day: bounded by the time span, not by the data size.
        messages = dict(batch.groupBy(event_day().alias("date")).agg(F.count(F.lit(1))).collect())
        add_batch(_batch_totals(batch, widths, sum(messages.values())), totals, batch_id)
        if messages:
            parts = read_batches(spark, totals, BUCKET_TOTALS_SCHEMA).where(F.col("date").isin([*messages]))
            levels = subtotal_levels(summed_parts(parts, BUCKET_KEYS), bucket, placed=True)
            overwrite_report_days(spark, daily_peaks(levels, REPORT_KEYS), table)

    return _run(rows.writeStream.foreachBatch(refresh), checkpoint, until_done)


def stream_daily_peak(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """The all-subtotal daily peak report of the whole log, maintained by a stream."""
    table = table or fresh_path(spark, "stream_daily_peak")
    stream = selected_stream(log_stream(spark, tables_dir))
    maintain_daily_peaks(stream, table, checkpoint_of(table))
    return read_report_table(spark, table)


# ---------------------------------------------------------------- peaks with a load deadline


def within_grace(stream: DataFrame, grace_days: int = DEFAULT_GRACE_DAYS) -> DataFrame:
    """Rows loaded no later than ``grace_days`` after their event day (early loads count).

    Only a row's own two dates decide, so a day stays as it is once all rows
    loaded by its deadline have arrived.
    """
    return stream.where(F.col("data_load_date") <= F.date_add(event_day(), grace_days))


def stream_peak_with_grace(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Streaming daily peaks where a message counts only if loaded within three days."""
    table = table or fresh_path(spark, "stream_peak_with_grace")
    stream = within_grace(selected_stream(log_stream(spark, tables_dir)))
    maintain_daily_peaks(stream, table, checkpoint_of(table))
    return read_report_table(spark, table)


# ---------------------------------------------------------------- equivalent SQL (DuckDB)

def _stream_sql():
    from tidemark.plans import sqltext

    base = f"SELECT *, {sqltext.LABELS} FROM message_log WHERE to_cc IN ('US', 'CA') AND date_created IS NOT NULL"
    grace = base + " AND data_load_date IS NOT NULL AND data_load_date <= CAST(date_created AS DATE) + 3"
    totals = f"WITH sel AS ({base}),\nb AS ({sqltext.bucket_totals('sel', [60])})\nSELECT * FROM b"

    def peaks(sel):
        return f"""WITH sel AS ({sel}),
b AS ({sqltext.bucket_totals('sel', DEFAULT_WIDTHS)}),
lv AS ({sqltext.levels('b')})
{sqltext.peaks('lv')}"""

    return totals, peaks(base), peaks(grace)


STREAM_BUCKET_TOTALS_SQL, STREAM_DAILY_PEAK_SQL, STREAM_PEAK_WITH_GRACE_SQL = _stream_sql()
