"""Partitioned reads from a JDBC database.

Spark splits the numeric partition column's ``[lower, upper)`` range into
``num_partitions`` strides; the first stride also takes values below ``lower``
and NULLs, the last everything from its start up.  So the bounds only spread
the work: every row is read exactly once, whatever the bounds or count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schema import MESSAGE_LOG_SCHEMA


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", column)
        .option("lowerBound", lower)
        .option("upperBound", upper)
        .option("numPartitions", num_partitions)
        .option("preferTimestampNTZ", "true")
        .options(**(properties or {}))
        .load()
    )


def read_message_log_jdbc(spark, url, table, column, lower, upper, num_partitions, properties=None) -> DataFrame:
    """The message log from a JDBC table, cast to its declared twelve columns."""
    df = read_jdbc(spark, url, table, column, lower, upper, num_partitions, properties)
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in MESSAGE_LOG_SCHEMA.fields])
