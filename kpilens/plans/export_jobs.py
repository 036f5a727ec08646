"""Export and ingest jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpilens.session import output_dir
from kpilens.sources import exports, ingest
from kpilens.sources.tables import PING, RESOURCE, THROUGHPUT, read_table, table_path


def json_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Resource-agent points written as JSON records and read back with the table's schema."""
    path = out or output_dir(spark, root, "resource_agent_json")
    return exports.json_round_trip(read_table(spark, root, RESOURCE), path)


def csv_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Ping-agent points written as CSV with a header and read back with the table's schema."""
    path = out or output_dir(spark, root, "ping_agent_csv")
    return exports.csv_round_trip(read_table(spark, root, PING), path)


def ingest_measurement_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validated ingest of the throughput export: clean table plus quarantine."""
    target = out or output_dir(spark, root, "throughput_ingest")
    return ingest.ingest(spark, table_path(root, THROUGHPUT), target)
