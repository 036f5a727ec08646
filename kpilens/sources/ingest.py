"""Validated ingest of exported measurement points.

Rows are read with a declared schema (a stored column of another type is an
error, never a silent cast), checked, and split into a clean table
partitioned by datasource and a quarantine table that keeps each bad row
with its reason.  Both are written in overwrite mode, so rerunning after a
stop replaces a partial result instead of adding to it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilens.functions.columns import col, finite_or_null, ns_to_timestamp

THROUGHPUT_SCHEMA = T.StructType(
    [
        T.StructField("time", T.LongType()),
        T.StructField("datasource", T.StringType()),
        T.StructField("ExecutionId", T.StringType()),
        T.StructField("ExperimentId", T.StringType()),
        T.StructField("iteration", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("cell_id", T.StringType()),
        *[
            T.StructField(f, T.DoubleType())
            for f in (
                "dl_avg_thput_kbps",
                "dl_statdtx_ratio",
                "dl_pdcch_ratio",
                "dl_ack_count",
                "dl_ack_ratio",
                "dl_byte_count",
                "ul_avg_thput_kbps",
            )
        ],
    ]
)

# Plausible point times: 2000-01-01 (inclusive) to 2100-01-01 (exclusive), in ns.
EARLIEST_NS = 946_684_800 * 1_000_000_000
LATEST_NS = 4_102_444_800 * 1_000_000_000


def check_schema(found: T.StructType, declared: T.StructType) -> None:
    """Raise when a declared column is missing or stored with another type."""
    have = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in have:
            raise ValueError(f"column {f.name!r} is missing")
        if have[f.name] != f.dataType:
            raise TypeError(f"column {f.name!r} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType = THROUGHPUT_SCHEMA) -> DataFrame:
    """Read Parquet points with a declared schema after checking the stored types match."""
    check_schema(spark.read.parquet(path).schema, schema)
    return spark.read.schema(schema).parquet(path)


def validate(points: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid point, else why it is quarantined."""
    no_id = col("ExecutionId").isNull() & col("ExperimentId").isNull()
    t = col("time")
    bad_time = t.isNull() | (t < F.lit(EARLIEST_NS)) | (t >= F.lit(LATEST_NS))
    return points.withColumn(
        "reason",
        F.when(no_id, F.lit("no experiment id")).when(bad_time, F.lit("time out of range")),
    )


def clean(points: DataFrame, schema: T.StructType = THROUGHPUT_SCHEMA) -> DataFrame:
    """Valid points in the clean layout: TIMESTAMP ``time``, raw ``time_ns``, NaN and infinities as null."""
    fields = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    tags = [f.name for f in schema.fields if f.name not in fields and f.name != "time"]
    return points.select(
        ns_to_timestamp("time").alias("time"),
        col("time").alias("time_ns"),
        *[col(c) for c in tags],
        *[finite_or_null(col(f)).alias(f) for f in fields],
    )


def ingest(spark: SparkSession, source: str, target: str, schema: T.StructType = THROUGHPUT_SCHEMA) -> DataFrame:
    """Ingest ``source`` into ``target/clean`` (partitioned by datasource) and ``target/quarantine``.

    Returns the clean table as written.  Valid plus quarantined rows equal
    the input rows.
    """
    checked = validate(read_declared(spark, source, schema))
    clean_path = os.path.join(target, "clean")
    quarantine_path = os.path.join(target, "quarantine")
    checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    valid = clean(checked.filter(F.col("reason").isNull()), schema)
    valid.write.mode("overwrite").partitionBy("datasource").parquet(clean_path)
    # folder names would otherwise turn a datasource such as 007 into a number
    out = spark.read.schema(valid.schema).parquet(clean_path)
    order = ["time", "time_ns", *[f.name for f in schema.fields if f.name != "time"]]
    return out.select(*order)
