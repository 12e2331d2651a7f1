"""Streams fed in several files and restarted from their checkpoints equal batch results."""

import glob
import os
import shutil
import tempfile
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from tests.compare import assert_same
from tests.conftest import tables
from tidemark.operators import subtotals
from tidemark.plans.storage import read_report_table
from tidemark.streaming import ingest, reports

SF = "odd"


def _split(spark, order_by, parts=4):
    src = tempfile.mkdtemp(prefix="tidemark-split-")
    df = spark.read.parquet(os.path.join(tables(SF), "message_log.parquet"))
    df.repartitionByRange(parts, *[F.col(c).asc_nulls_last() for c in order_by]).write.mode("overwrite").parquet(
        src + "/all"
    )
    return sorted(glob.glob(src + "/all/part-*.parquet"))


def _feed(files, folder, lo, hi):
    # The file source takes new files oldest first: give each a distinct time.
    base = time.time() - 1000
    for i in range(lo, hi):
        dst = os.path.join(folder, f"{i:03d}.parquet")
        shutil.copy(files[i], dst)
        os.utime(dst, (base + i, base + i))


def _two_phase(spark, files, start):
    """Deliver half the files, run to completion, deliver the rest, run again (a restart)."""
    incoming = tempfile.mkdtemp(prefix="tidemark-in-")
    half = len(files) // 2
    _feed(files, incoming, 0, half)
    start(reports.message_stream(spark, incoming, max_files_per_trigger=1))
    _feed(files, incoming, half, len(files))
    start(reports.message_stream(spark, incoming, max_files_per_trigger=1))


def test_bucket_totals_stream_survives_restart(spark, scratch):
    files = _split(spark, ["message_sid"])
    table, ckpt = scratch + "/totals", scratch + "/ckpt"
    _two_phase(spark, files, lambda s: reports.maintain_bucket_totals(reports.selected_stream(s), table, ckpt))
    got = reports.read_bucket_totals(spark, table)
    assert_same(got, reports.STREAM_BUCKET_TOTALS_SQL, tables(SF))


def test_daily_peak_stream_counts_late_rows(spark, scratch):
    # Files cut by event time and delivered newest first: every later file is late.
    files = list(reversed(_split(spark, ["date_created"])))
    table, ckpt = scratch + "/peaks", scratch + "/ckpt"
    _two_phase(spark, files, lambda s: reports.maintain_daily_peaks(reports.selected_stream(s), table, ckpt))
    assert_same(read_report_table(spark, table), reports.STREAM_DAILY_PEAK_SQL, tables(SF))


def test_peak_with_grace_stream(spark, scratch):
    files = _split(spark, ["data_load_date"])
    table, ckpt = scratch + "/grace", scratch + "/ckpt"
    _two_phase(
        spark,
        files,
        lambda s: reports.maintain_daily_peaks(reports.within_grace(reports.selected_stream(s)), table, ckpt),
    )
    assert_same(read_report_table(spark, table), reports.STREAM_PEAK_WITH_GRACE_SQL, tables(SF))


def test_an_event_far_ahead_hides_no_later_rows(spark, scratch):
    # Made-up dates: one message of the first file claims to be five months ahead of all others.
    log = spark.read.parquet(os.path.join(tables(SF), "message_log.parquet"))
    log = log.where("date_created is not null and to_cc = 'US'").withColumn("data_load_date", F.to_date("date_created"))
    days = [r[0] for r in log.select("data_load_date").distinct().orderBy("data_load_date").limit(4).collect()]
    source = []
    for day in days:
        rows = log.where(F.col("data_load_date") == day).limit(5)
        if day == days[0]:
            ahead = F.col("date_created") + F.expr("interval 150 days")
            rows = rows.unionByName(rows.limit(1).withColumn("date_created", ahead))
        rows.coalesce(1).write.parquet(f"{scratch}/{day}")
        source += glob.glob(f"{scratch}/{day}/part-*.parquet")
    table, ckpt = scratch + "/peaks", scratch + "/ckpt"
    _two_phase(
        spark,
        source,
        lambda s: reports.maintain_daily_peaks(reports.within_grace(reports.selected_stream(s)), table, ckpt),
    )
    got = {r[0] for r in read_report_table(spark, table).select("date").distinct().collect()}
    assert set(days) < got and len(got) == 5


def test_a_batch_stopped_before_its_report_is_completed_once(spark, scratch, monkeypatch):
    files = _split(spark, ["message_sid"], parts=2)
    incoming, table, ckpt = tempfile.mkdtemp(prefix="tidemark-in-"), scratch + "/peaks", scratch + "/ckpt"
    _feed(files, incoming, 0, len(files))

    def run():
        stream = reports.message_stream(spark, incoming, max_files_per_trigger=1)
        reports.maintain_daily_peaks(reports.selected_stream(stream), table, ckpt)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(reports, "overwrite_report_days", stop)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    assert_same(read_report_table(spark, table), reports.STREAM_DAILY_PEAK_SQL, tables(SF))


def test_ingest_dedupe_stream_writes_each_id_once(spark, scratch):
    files = _split(spark, ["data_load_date"], parts=6)
    out, ckpt = scratch + "/dedup", scratch + "/ckpt"
    _two_phase(spark, files, lambda s: ingest.ingest_deduplicated(s, out, ckpt))
    got = ingest.read_deduplicated(spark, out)
    assert_same(got, ingest.STREAM_INGEST_DEDUPE_SQL, tables(SF))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (reports.stream_bucket_totals, reports.STREAM_BUCKET_TOTALS_SQL),
        (reports.stream_daily_peak, reports.STREAM_DAILY_PEAK_SQL),
        (reports.stream_peak_with_grace, reports.STREAM_PEAK_WITH_GRACE_SQL),
        (ingest.stream_ingest_dedupe, ingest.STREAM_INGEST_DEDUPE_SQL),
    ],
)
def test_a_second_run_takes_in_new_files_only(spark, scratch, job, sql):
    files = _split(spark, ["data_load_date"], parts=3)
    os.makedirs(scratch + "/message_log.parquet")
    for upto in (1, 3, 3):
        _feed(files, scratch + "/message_log.parquet", 0 if upto == 1 else 1, upto)
        found = job(spark, scratch, scratch + "/table")
    assert_same(found, sql, tables(SF))


def test_ingest_recovers_from_a_stop_between_writing_and_committing(spark, scratch, monkeypatch):
    files = _split(spark, ["data_load_date"], parts=2)
    incoming = tempfile.mkdtemp(prefix="tidemark-in-")
    _feed(files, incoming, 0, len(files))

    def run():
        stream = reports.message_stream(spark, incoming, max_files_per_trigger=1)
        ingest.ingest_deduplicated(stream, scratch + "/out", scratch + "/ckpt")

    def stop_after(*batch):
        add_batch(*batch)
        raise OSError("stopped")

    add_batch = ingest.add_batch
    with monkeypatch.context() as patched:
        patched.setattr(ingest, "add_batch", stop_after)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    assert_same(ingest.read_deduplicated(spark, scratch + "/out"), ingest.STREAM_INGEST_DEDUPE_SQL, tables(SF))


def test_entry_functions_run(spark):
    assert reports.stream_bucket_totals(spark, tables("sf0.001")).count() > 0
    assert ingest.stream_ingest_dedupe(spark, tables("sf0.001")).count() > 0


def test_ingest_remembers_ids_by_its_table_alone(spark, scratch):
    files = _split(spark, ["data_load_date"], parts=2)
    out, ckpt = scratch + "/dedup", scratch + "/ckpt"
    _two_phase(spark, files, lambda s: ingest.ingest_deduplicated(s, out, ckpt))
    assert os.path.exists(ckpt + "/offsets") and not os.path.exists(ckpt + "/state")


def test_larger_batches_take_more_tasks(spark, monkeypatch):
    batch = reports.selected_stream(spark.read.parquet(tables("sf0.001") + "/message_log.parquet"))
    monkeypatch.setattr(subtotals, "ROWS_PER_PARTITION", 100)
    totals = reports._batch_totals(batch, (3, 7))
    assert totals.rdd.getNumPartitions() >= batch.count() * 2 / 100 > 8


def test_messages_are_not_copied_per_width_before_they_are_shuffled(spark):
    batch = reports.selected_stream(spark.read.parquet(tables("sf0.001") + "/message_log.parquet"))
    totals = reports._batch_totals(batch, (3, 7))
    assert {row.m_window for row in totals.select("m_window").distinct().collect()} == {3, 7}
    assert "Generate" not in totals._jdf.queryExecution().executedPlan().toString()


def test_all_widths_share_one_shuffle_of_the_messages(spark):
    batch = reports.selected_stream(spark.read.parquet(tables("sf0.001") + "/message_log.parquet"))
    totals = reports._batch_totals(batch, (3, 7, 3000))
    totals.collect()
    plan = totals._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 2 and plan.count("FileScan") == 1


def test_a_busy_hour_is_summed_by_several_tasks(spark):
    batch = reports.selected_stream(spark.read.parquet(tables("sf0.001") + "/message_log.parquet"))
    # Made-up times: all messages in one minute.
    minute = F.expr("timestampadd(SECOND, second(date_created), timestamp_ntz '2026-10-05 12:30:00')")
    batch = batch.withColumn("date_created", minute)
    rows_by_task = reports._batch_totals(batch, (3600,)).rdd.glom().map(len).collect()
    assert sum(rows > 0 for rows in rows_by_task) > 2


@pytest.mark.parametrize("widths", [(3, 7, 3000), (7, 5000, 90000), (60,)])
def test_buckets_cut_between_tasks_sum_to_whole_ones(spark, widths):
    batch = reports.selected_stream(spark.read.parquet(tables(SF) + "/message_log.parquet"))
    # Made-up times: copies of the messages just before and after 00:50 and 01:00, where slices of the day end.
    edges = [F.expr(f"cast(date_created as date) + interval '{at}' second") for at in (2999, 3000, 3599, 3600)]
    edges = [batch.withColumn("date_created", edge.cast("timestamp_ntz")) for edge in edges]
    for edge in edges:
        batch = batch.unionByName(edge)
    names = reports.BUCKET_TOTALS_SCHEMA.names
    found = subtotals.summed_parts(reports._batch_totals(batch, widths), reports.BUCKET_KEYS).select(*names)
    expected = reports.bucket_totals(reports.labelled_buckets(batch, widths)).select(*names)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))


def test_more_stored_totals_take_more_tasks(spark, monkeypatch):
    batch = reports.selected_stream(spark.read.parquet(tables("sf0.001") + "/message_log.parquet"))
    parts = reports._batch_totals(batch, (3,)).cache()
    monkeypatch.setattr(subtotals, "ROWS_PER_PARTITION", 100)
    summed = subtotals.summed_parts(parts.union(parts), reports.BUCKET_KEYS)
    assert summed.count() == parts.count()
    assert summed.rdd.getNumPartitions() >= parts.count() * 2 / 100 > 8
