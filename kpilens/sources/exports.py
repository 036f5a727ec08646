"""File exports and imports: CSV and JSON round trips, and measurement CSV loading.

Exports write with Spark's file writers (one file per partition, in
parallel) and read back with a declared schema, so the round trip never
depends on type inference.  NaN is written as null: JSON has no NaN, and a
missing value is what NaN means in these tables.

``read_measurement_csv`` loads a CSV export whose types are unknown.  All
columns are read as text; one aggregation then decides, per column, whether
every non-empty value is an integer, a number or a boolean, and the columns
are cast accordingly.  Id tags always stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilens.functions.columns import col, nan_to_null, ns_to_timestamp

# Tag columns that keep their text even when every value is a number.
TEXT_TAGS = ("datasource", "ExecutionId", "ExperimentId", "host", "hostname", "appname", "cell_id")

CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# What a quoted empty field reads as before it becomes empty text again; an unquoted one is null.
_EMPTY_TEXT = "\x00empty"

_INT = r"^[+-]?[0-9]+$"
_NUM = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$|^[+-]?(NaN|Infinity|inf)$"
_BOOL = r"^(?i)(true|false)$"


def _nan_as_null(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            nan_to_null(col(f.name)).alias(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else col(f.name)
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header; quotes, commas and line breaks are quoted (RFC 4180)."""
    writer = _nan_as_null(df).write.mode("overwrite")
    for k, v in (CSV_OPTIONS | KEEP_SPACES).items():
        writer = writer.option(k, v)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a declared schema."""
    reader = spark.read.schema(schema).option("emptyValue", _EMPTY_TEXT)
    for k, v in (CSV_OPTIONS | KEEP_SPACES).items():
        reader = reader.option(k, v)
    texts = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    read = reader.csv(path)
    return read.select(*[F.when(col(c) == _EMPTY_TEXT, F.lit("")).otherwise(col(c)).alias(c) if c in texts else col(c) for c in read.columns])


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` as CSV with a header and read it back unchanged (NaN as null)."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def json_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` as JSON records and read them back with its schema (NaN as null)."""
    _nan_as_null(df).write.mode("overwrite").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def read_measurement_csv(spark: SparkSession, path: str, text_columns=TEXT_TAGS, time_col: str = "time") -> DataFrame:
    """Load a measurement exported as CSV with nanosecond times, inferring column types.

    Integers become BIGINT, other numbers DOUBLE, true/false BOOLEAN; empty
    fields and NaN become null; ``time`` becomes a TIMESTAMP truncated to
    microseconds.  Names are kept exactly.  A header-only or empty file
    gives an empty table.
    """
    reader = spark.read
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    raw = reader.option("inferSchema", "false").csv(path)
    if not raw.columns:
        return spark.createDataFrame([], T.StructType([]))
    infer = [c for c in raw.columns if c not in text_columns]
    kinds = {}
    if infer:
        checks = []
        for i, c in enumerate(infer):
            v = F.trim(col(c))
            present = v.isNotNull() & (v != "")
            checks += [
                F.bool_and(~present | v.rlike(_INT)).alias(f"i{i}"),
                F.bool_and(~present | v.rlike(_NUM)).alias(f"n{i}"),
                F.bool_and(~present | v.rlike(_BOOL)).alias(f"b{i}"),
                F.count(F.when(present, 1)).alias(f"c{i}"),
            ]
        # one aggregation over the file decides every column's type
        row = raw.agg(*checks).first()
        for i, c in enumerate(infer):
            if row[f"c{i}"] == 0:
                kinds[c] = T.StringType()
            elif row[f"i{i}"]:
                kinds[c] = T.LongType()
            elif row[f"n{i}"]:
                kinds[c] = T.DoubleType()
            elif row[f"b{i}"]:
                kinds[c] = T.BooleanType()
            else:
                kinds[c] = T.StringType()
    out = []
    for c in raw.columns:
        v = F.when(F.trim(col(c)) != "", col(c))
        if c == time_col:
            out.append(F.trim(v).cast(T.LongType()).alias(c))
        elif c in kinds and isinstance(kinds[c], T.DoubleType):
            out.append(nan_to_null(v.cast(T.DoubleType())).alias(c))
        elif c in kinds and isinstance(kinds[c], (T.LongType, T.BooleanType)):
            out.append(F.trim(v).cast(kinds[c]).alias(c))
        else:
            out.append(col(c))
    typed = raw.select(*out)
    if time_col in typed.columns:
        typed = typed.withColumn(time_col, ns_to_timestamp(time_col))
    return typed


__all__ = ["csv_round_trip", "json_round_trip", "read_csv", "read_measurement_csv", "write_csv"]
