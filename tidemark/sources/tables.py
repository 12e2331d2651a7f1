"""Parquet and CSV readers that enforce the declared schemas.

An explicit read schema alone would turn a missing column into NULLs. So every
declared column must be present in every file with the declared type, else the
read fails and names a file at fault.

For tables of several files, each declared column gets a default that no real
row holds; Spark fills it in where a file lacks the column. Executors then look
for these defaults in parallel: row-group statistics in the footers rule them
out for all files that have the column, so no data is read, and a file with
another type stops the search. Times have no such statistics and are checked as
their rows are read.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schema import ALLOWLIST_SCHEMA, MESSAGE_LOG_SCHEMA, REPORT_SPEC_SCHEMA


class SchemaMismatch(ValueError):
    """Stored data that cannot be read as the declared schema."""


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(stored, T.StructType):
        by_name = {f.name: f.dataType for f in stored.fields}
        return all(f.name in by_name and _compatible(by_name[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _compatible(stored.elementType, declared.elementType)
    return stored == declared


def enforce_schema(stored: T.StructType, declared: T.StructType, what: str) -> None:
    by_name = {f.name: f.dataType for f in stored.fields}
    for f in declared.fields:
        if f.name not in by_name:
            raise SchemaMismatch(f"{what}: column {f.name!r} is missing")
        if not _compatible(by_name[f.name], f.dataType):
            raise SchemaMismatch(
                f"{what}: column {f.name!r} is {by_name[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )


#: By type, the SQL literal that stands for a column its file does not have.
_ABSENT = {
    T.StringType(): "'\U0010ffff<absent>'",
    T.LongType(): "9223372036854775807L",
    T.DateType(): "DATE'9999-12-31'",
    T.TimestampNTZType(): "TIMESTAMP_NTZ'9999-12-31 23:59:59.999999'",
}


def marking_absent_columns(schema: T.StructType) -> T.StructType:
    """The schema, with defaults that reveal columns missing from a file."""

    def marked(field: T.StructField) -> T.StructField:
        absent = _ABSENT.get(field.dataType)
        defaults = {"CURRENT_DEFAULT": absent, "EXISTS_DEFAULT": absent} if absent else {}
        return T.StructField(field.name, field.dataType, field.nullable, defaults)

    return T.StructType([marked(field) for field in schema.fields])


def _is_absent(field: T.StructField) -> Column:
    return F.col(field.name) == F.expr(_ABSENT[field.dataType])


def require_columns(rows: DataFrame, schema: T.StructType, what: str, kinds: tuple = tuple(_ABSENT)) -> DataFrame:
    """Fail on the first row whose file lacks a column of one of these types; ``rows`` mark absent columns."""
    checked = rows.select("*", F.col("_metadata.file_path").alias("_file"))
    for field in schema.fields:
        if field.dataType in kinds:
            fault = F.concat(F.lit(f"{what}: column '{field.name}' is missing in "), F.col("_file"))
            checked = checked.where(F.when(_is_absent(field), F.raise_error(fault).cast("boolean")).otherwise(True))
    return checked.select(*[F.col(field.name).alias(field.name, metadata={}) for field in schema.fields])


def read_parquet_enforced(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet whose stored columns must match ``schema``; extra columns are dropped."""
    df = spark.read.parquet(path)
    if len(df.inputFiles()) <= 1:
        enforce_schema(df.schema, schema, what)
        return df.select(*[df[f.name] for f in schema.fields])
    enforce_schema(df.schema, T.StructType([field for field in schema.fields if field.dataType not in _ABSENT]), what)
    rows = spark.read.schema(marking_absent_columns(schema)).parquet(path)
    by_footer = [field for field in schema.fields if field.dataType in _ABSENT and field.dataType != T.TimestampNTZType()]
    if by_footer:
        lacking = F.array_compact(F.array(*[F.when(_is_absent(field), F.lit(field.name)) for field in by_footer]))
        any_absent = _is_absent(by_footer[0])
        for field in by_footer[1:]:
            any_absent |= _is_absent(field)
        for columns, file in rows.where(any_absent).select(lacking, "_metadata.file_path").limit(1).collect():
            raise SchemaMismatch(f"{what}: columns {columns} are missing in {file}")
    return require_columns(rows, schema, what, kinds=(T.TimestampNTZType(),))


def read_message_log(spark: SparkSession, path: str) -> DataFrame:
    """The message log with its twelve declared columns, values unchanged."""
    return read_parquet_enforced(spark, path, MESSAGE_LOG_SCHEMA, "message log")


def read_allowlist(spark: SparkSession, path: str) -> DataFrame:
    """An allow-list with one text column ``id``: a CSV file if so named, else a table."""
    if path.lower().endswith(".csv"):
        return read_allowlist_csv(spark, path)
    return read_parquet_enforced(spark, path, ALLOWLIST_SCHEMA, "allow-list")


def read_report_specs(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_enforced(spark, path, REPORT_SPEC_SCHEMA, "report specs")


def read_allowlist_csv(spark: SparkSession, path: str) -> DataFrame:
    """The ``id`` column of a CSV allow-list, as text exactly as written.

    The column is found by its header name; nothing is trimmed or inferred, so
    leading zeros and trailing blanks survive.  A header-only file gives zero
    rows.  A missing file is an error.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if "id" not in df.columns:
        if not df.columns or df.columns == ["_c0"]:
            # A file with no lines at all has no header to name the column.
            raise SchemaMismatch(f"allow-list CSV has no 'id' header: {path}")
        raise SchemaMismatch(f"allow-list CSV has no 'id' column: {df.columns}")
    return df.select(df["id"].cast("string").alias("id"))
