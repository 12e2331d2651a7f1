"""How operators read a table of texts and keep intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.workspace import shared_dir

#: Texts can be long: batches of so many rows keep the memory of tasks small.
ROWS_AT_ONCE = 1000
#: A bucket is loaded whole. It takes what comes from about so many bytes of text.
BUCKET_BYTES = 8 << 20
BUCKETS_PER_PARTITION = 8
#: Facts about groups are sent to all tasks up to this number of rows, and joined by a shuffle beyond it.
BROADCAST_ROWS = 1_000_000


def small_batches(spark: SparkSession) -> None:
    """Let the session send at most `ROWS_AT_ONCE` rows at a time to Python."""
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) not in range(1, ROWS_AT_ONCE + 1):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def unused_name(frame: DataFrame, name: str) -> str:
    """The name, with as many underscores behind it as keep it apart from the frame's columns in any case."""
    taken = {column.lower() for column in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def settle(frame: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder, so that no lost executor takes it along."""
    shared_dir(frame.sparkSession)
    return frame.checkpoint()


def bucket_count(texts: DataFrame) -> int:
    """How many buckets the work on a `text` column is dealt to: their size stays the same as the texts grow."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(BUCKETS_PER_PARTITION * partitions, -(-size // BUCKET_BYTES))


def settle_small(frame: DataFrame) -> DataFrame:
    """Settle a result that is mostly small; joins broadcast it only if it is."""
    frame = settle(frame)
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def map_columns(frame: DataFrame, function: Callable[..., Iterator[dict]], schema: str) -> DataFrame:
    """Pass each batch's columns, as Python lists, to `function`, which yields dicts of result columns."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    small_batches(frame.sparkSession)
    arrow_schema = to_arrow_schema(_parse_datatype_string(schema))

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for columns in function(*(column.to_pylist() for column in batch.columns)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[field.name], field.type) for field in arrow_schema], schema=arrow_schema
                )

    return frame.mapInArrow(batches, schema)
