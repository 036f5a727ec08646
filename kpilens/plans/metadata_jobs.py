"""Execution metadata upserts and point de-duplication.

Execution metadata arrives as points: one when an execution starts and usually
one after it ends; a later point overrides the fields it sets.  The merge keeps,
per batch of points, a small partial row per execution (for every column its
latest non-null value and that value's time).  The current table aggregates
the partials of all batches.  Re-merging a batch replaces its partials, so the
merge is repeatable, and the aggregate is order-independent.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.functions.columns import col
from kpilens.session import output_dir
from kpilens.sources.tables import METADATA, PING, read_table

KEY = "ExecutionId"
META_COLUMNS = (
    "datasource",
    "ExperimentId",
    "test_case",
    "Operator",
    "Network",
    "awgn_state",
    "cell_id",
    "Iterations",
    "DateTime",
    "Verdict",
    "Comments",
)


def metadata_partials(points: DataFrame, columns=META_COLUMNS) -> DataFrame:
    """Per execution: each column's latest non-null value with its time, time range and point count."""
    aggs = []
    for c in columns:
        present = col(c).isNotNull()
        aggs.append(F.max_by(col(c), F.when(present, F.col("time"))).alias(f"{c}__v"))
        aggs.append(F.max(F.when(present, F.col("time"))).alias(f"{c}__t"))
    return points.groupBy(KEY).agg(
        *aggs,
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.count(F.lit(1)).alias("points"),
    )


def combine_partials(partials: DataFrame, columns=META_COLUMNS) -> DataFrame:
    """Current row per execution from the partials of any number of batches."""
    aggs = [F.max_by(F.col(f"{c}__v"), F.col(f"{c}__t")).alias(c) for c in columns]
    return partials.groupBy(KEY).agg(
        *aggs,
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("points").cast("bigint").alias("points"),
    )


def current_executions(spark: SparkSession, root: str) -> DataFrame:
    """One current row per execution, computed from all stored metadata points."""
    return combine_partials(metadata_partials(read_table(spark, root, METADATA)))


def merge_metadata_batch(spark: SparkSession, points: DataFrame, table: str, batch_id: str) -> DataFrame:
    """Upsert a batch of metadata points into the executions table at ``table``.

    The batch's partials overwrite ``table/partials/batch=<batch_id>``; the
    current table ``table/current`` is then rebuilt from all partials.  Running
    the same batch again, or batches in another order, gives the same table.
    """
    partial_root = os.path.join(table, "partials")
    part = metadata_partials(points).withColumn("batch", F.lit(str(batch_id)))
    (
        part.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(partial_root)
    )
    current = combine_partials(spark.read.parquet(partial_root).drop("batch"))
    current_path = os.path.join(table, "current")
    current.write.mode("overwrite").parquet(current_path)
    return spark.read.parquet(current_path)


def merge_execution_metadata(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge all execution metadata points as one batch into the executions table."""
    table = out or output_dir(spark, root, "executions")
    merged = merge_metadata_batch(spark, read_table(spark, root, METADATA), table, "full-load")
    return merged.select(KEY, *META_COLUMNS, "first_time", "last_time", "points")


POINT_KEY = ("time", "datasource", "ExecutionId", "ExperimentId", "host")


def dedupe_points(points: DataFrame, key=POINT_KEY) -> DataFrame:
    """One row per point key (nulls equal), a whole input row each, with ``duplicates`` = rows - 1.

    Grouping on the key keeps null keys together; ``any_value`` of a struct
    picks one row whole and aggregates partially before the shuffle.
    """
    rest = [c for c in points.columns if c not in key]
    out = points.groupBy(*[col(k) for k in key]).agg(
        F.any_value(F.struct(*[col(c) for c in rest])).alias("_row"),
        (F.count(F.lit(1)) - 1).alias("duplicates"),
    )
    return out.select(*key, *[F.col("_row")[c].alias(c) for c in rest], "duplicates")


def dedupe_measurement_points(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the ping measurement with repeated and rewritten points collapsed, and read it back."""
    path = out or output_dir(spark, root, "ping_points_deduplicated")
    deduped = dedupe_points(read_table(spark, root, PING))
    deduped.write.mode("overwrite").parquet(path)
    cols = ["time", "datasource", "ExecutionId", "ExperimentId", "host", "iteration", "delay_ms", "Success", "duplicates"]
    return spark.read.parquet(path).select(*cols)
