import os

import pytest

from pyspark.errors import StreamingQueryException

from tests.conftest import tables
from tidemark.sources.tables import SchemaMismatch, read_allowlist_csv, read_message_log
from tidemark.streaming.reports import message_stream


def test_allowlist_csv_keeps_ids_as_written(spark, scratch):
    path = os.path.join(scratch, "ids.csv")
    with open(path, "w") as f:
        f.write("id\nAC1 \n0004417\nac2\n0004417\n")
    got = [r.id for r in read_allowlist_csv(spark, path).collect()]
    assert sorted(got) == sorted(["AC1 ", "0004417", "ac2", "0004417"])


def test_allowlist_csv_header_only_is_empty(spark, scratch):
    path = os.path.join(scratch, "empty.csv")
    with open(path, "w") as f:
        f.write("id\n")
    df = read_allowlist_csv(spark, path)
    assert df.columns == ["id"] and df.count() == 0


def test_allowlist_csv_found_by_header_name(spark, scratch):
    path = os.path.join(scratch, "two.csv")
    with open(path, "w") as f:
        f.write("note,id\nx,AC9\n")
    assert [r.id for r in read_allowlist_csv(spark, path).collect()] == ["AC9"]


def test_missing_allowlist_file_is_an_error(spark, scratch):
    with pytest.raises(Exception):
        read_allowlist_csv(spark, os.path.join(scratch, "nowhere.csv")).count()


def test_log_with_a_wrong_column_type_fails(spark, scratch):
    path = os.path.join(scratch, "bad_log")
    spark.createDataFrame([("SM1", "not a time")], "message_sid string, date_created string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_message_log(spark, path)


def folder_with_one_bad_file(spark, scratch, change):
    """Three files of the log, the last one changed."""
    log = spark.read.parquet(os.path.join(tables("sf0.001"), "message_log.parquet"))
    for rows in (log, log, change(log)):
        rows.coalesce(1).write.mode("append").parquet(scratch + "/log")
        files = {os.path.join(scratch, "log", name) for name in os.listdir(scratch + "/log") if name.endswith(".parquet")}
        last = max(files, key=os.path.getmtime)
    return os.path.basename(last)


@pytest.mark.parametrize("column", ["account_sid", "flags", "data_load_date", "date_created"])
def test_one_file_without_a_column_fails_and_is_named(spark, scratch, column):
    bad = folder_with_one_bad_file(spark, scratch, lambda log: log.drop(column))
    with pytest.raises(Exception, match=f"(?s){column}.*{bad}"):
        read_message_log(spark, scratch + "/log").where("to_cc = 'US'").collect()
    with pytest.raises(StreamingQueryException, match=f"(?s){column}.*{bad}"):
        stream = message_stream(spark, scratch + "/log").writeStream.format("noop").trigger(availableNow=True)
        stream.option("checkpointLocation", scratch + "/checkpoint").start().awaitTermination()


def test_one_file_with_another_type_fails_and_is_named(spark, scratch):
    bad = folder_with_one_bad_file(spark, scratch, lambda log: log.withColumn("flags", log["flags"].cast("string")))
    with pytest.raises(Exception, match=bad):
        read_message_log(spark, scratch + "/log").collect()


def test_whole_files_are_read_unchanged(spark, scratch):
    folder_with_one_bad_file(spark, scratch, lambda log: log)
    found = read_message_log(spark, scratch + "/log")
    one = read_message_log(spark, os.path.join(tables("sf0.001"), "message_log.parquet"))
    assert found.schema == one.schema
    assert found.exceptAll(one.unionAll(one).unionAll(one)).isEmpty() and found.count() == 3 * one.count()
