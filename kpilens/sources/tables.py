"""The measurement tables and how to read them.

A dataset root holds one Parquet table per measurement (one row per recorded
point, time in epoch nanoseconds) plus bookkeeping tables.  Readers keep the
scan lazy so filters and projections reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.functions.columns import col, ns_to_timestamp

THROUGHPUT = "throughput_measures"
RESOURCE = "adb_resource_agent"
PING = "adb_ping_agent"
SYSLOG = "syslog"
METADATA = "execution_metadata"
GRANTS = "access_grants"
ITERATION_PLAN = "iteration_plan"
KPI_CATALOG = "kpi_catalog"

# Tables holding measured points; the three first carry numeric KPIs.
POINT_TABLES = (THROUGHPUT, RESOURCE, PING, SYSLOG)
KPI_TABLES = (THROUGHPUT, RESOURCE, PING)
# Measurements the experiment browser hides.
HIDDEN_MEASUREMENTS = (METADATA, SYSLOG)

THROUGHPUT_FIELDS = (
    "dl_avg_thput_kbps",
    "dl_statdtx_ratio",
    "dl_pdcch_ratio",
    "dl_ack_count",
    "dl_ack_ratio",
    "dl_byte_count",
    "ul_avg_thput_kbps",
)
RESOURCE_FIELDS = ("available_ram_mb", "used_cpu_pct", "SNR", "RSSI", "total_ram")
PING_FIELDS = ("delay_ms", "Success")
FIELDS = {THROUGHPUT: THROUGHPUT_FIELDS, RESOURCE: RESOURCE_FIELDS, PING: PING_FIELDS}
ALL_FIELDS = THROUGHPUT_FIELDS + RESOURCE_FIELDS + PING_FIELDS

# Columns that describe a point rather than measure it.
BOOKKEEPING = (
    "time",
    "datasource",
    "ExecutionId",
    "ExperimentId",
    "iteration",
    "host",
    "hostname",
    "appname",
    "cell_id",
    "total_ram",
    "used_cpu_pct",
    "Success",
)

TARGET = "dl_avg_thput_kbps"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table, read lazily."""
    return spark.read.parquet(table_path(root, name))


def read_points(spark: SparkSession, root: str, name: str, with_timestamp: bool = False) -> DataFrame:
    """A measurement's points; optionally adds ``ts``, the point time as a TIMESTAMP."""
    df = read_table(spark, root, name)
    if with_timestamp:
        df = df.withColumn("ts", ns_to_timestamp("time"))
    return df


def scan_measurements(spark: SparkSession, root: str, measurements: list[str] | tuple[str, ...]) -> DataFrame:
    """Named measurements as one table: the union of their columns, tagged by name.

    ``time`` becomes a TIMESTAMP; a column a table lacks is null in its rows.
    """
    frames = []
    for name in measurements:
        df = read_table(spark, root, name)
        rest = [col(c) for c in df.columns if c != "time"]
        frames.append(df.select(F.lit(name).alias("measurement"), ns_to_timestamp("time").alias("time"), *rest))
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return out
