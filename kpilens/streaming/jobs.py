"""Structured Streaming jobs over measurement tables read as streams.

Late points are never dropped, so no watermark bounds the state.  The
aggregating jobs therefore keep their state as files, not in memory: each
micro-batch is reduced to partial aggregates (sums, counts, maxima per key)
and written under its batch id.  A replayed batch after a restart rewrites
the same folder, so nothing is lost or counted twice, and the current result
is the merge of all partials.  De-duplication keeps every key seen in the
state store (RocksDB when the session sets no other provider) and appends
each new key once to a file sink, which is exactly-once with its checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from kpilens.functions.columns import as_double, bucket_start, with_experiment_id
from kpilens.plans.metadata_jobs import POINT_KEY
from kpilens.session import output_dir
from kpilens.sources.tables import PING, SYSLOG, THROUGHPUT, THROUGHPUT_FIELDS

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored table read as a stream: files of ``root`` named like the table, and the part files of such folders."""
    pattern = f"{root}/{name}.parquet*"
    reader = spark.readStream.schema(spark.read.parquet(pattern).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def write_partials(
    stream: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    target: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start a query that writes ``reduce(batch)`` to ``target/batch=<id>`` for every micro-batch."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id}"))

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _read_partials(spark: SparkSession, target: str, schema: T.StructType | str) -> DataFrame:
    """All partials written so far; an empty table before the first batch."""
    try:
        return spark.read.schema(schema).parquet(target)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def current_partials(
    spark: SparkSession, base: str, ddl: str, combine: Callable[[DataFrame], DataFrame], every: int = 64
) -> DataFrame:
    """The partials of all batches so far, compacting old batches once enough have piled up.

    Batch partials live in ``base/partials/batch=<id>``; a compaction writes
    the combined partials of every batch up to ``K`` to
    ``base/compacted/upto=<K>``.  Readers take the newest compaction plus the
    batches after it, so a long-running stream does not re-read thousands of
    small folders.  Folders are only added, never removed, and a compaction
    stopped before its commit is invisible, so a rerun is safe.
    """
    batches = _read_partials(spark, os.path.join(base, "partials"), f"{ddl}, batch bigint")
    compacted = _read_partials(spark, os.path.join(base, "compacted"), f"{ddl}, upto bigint")
    upto = compacted.agg(F.max("upto")).first()[0]
    upto = -1 if upto is None else upto
    fresh = batches.filter(F.col("batch") > upto)
    merged = compacted.filter(F.col("upto") == upto).drop("upto").unionByName(fresh.drop("batch"))
    newest, count = fresh.agg(F.max("batch"), F.count_distinct("batch")).first()
    if count >= every:
        path = os.path.join(base, "compacted", f"upto={newest}")
        combine(merged).write.mode("overwrite").parquet(path)
        merged = spark.read.schema(ddl).parquet(path)
    return merged


# --- one-second throughput means ---------------------------------------------------------


def bucket_partials(batch: DataFrame, fields=THROUGHPUT_FIELDS) -> DataFrame:
    """Per experiment and second: sum and count of each field's values in a batch."""
    types = {f.name: f.dataType for f in batch.schema.fields}
    pts = with_experiment_id(batch)
    aggs = []
    for i, f in enumerate(fields):
        v = as_double(f, types[f])
        aggs += [F.sum(v).alias(f"s{i}"), F.count(v).alias(f"c{i}")]
    return pts.groupBy("experiment_id", bucket_start("time").alias("time")).agg(*aggs)


def merge_bucket_partials(partials: DataFrame, fields=THROUGHPUT_FIELDS) -> DataFrame:
    """Current means from all partials: total sum / total count per field."""
    aggs = [F.try_divide(F.sum(f"s{i}"), F.sum(f"c{i}")).alias(f) for i, f in enumerate(fields)]
    return partials.groupBy("experiment_id", "time").agg(*aggs)


def _bucket_partial_ddl(fields=THROUGHPUT_FIELDS) -> str:
    return "experiment_id string, time timestamp, " + ", ".join(f"s{i} double, c{i} bigint" for i, _ in enumerate(fields))


def combine_bucket_partials(partials: DataFrame, fields=THROUGHPUT_FIELDS) -> DataFrame:
    """Partials of several batches folded into one partial per experiment and second."""
    aggs = []
    for i, _ in enumerate(fields):
        aggs += [F.sum(f"s{i}").alias(f"s{i}"), F.sum(f"c{i}").cast("bigint").alias(f"c{i}")]
    return partials.groupBy("experiment_id", "time").agg(*aggs)


def stream_bucket_means(
    spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = None, every: int = 64
) -> DataFrame:
    """Maintain one-second throughput means from the measurement read as a stream.

    Runs until the available input is processed and returns the current
    means; rerunning resumes from the checkpoint.
    """
    base = out or output_dir(spark, root, "stream_bucket_means")
    target = os.path.join(base, "partials")
    q = write_partials(table_stream(spark, root, THROUGHPUT, files_per_batch), bucket_partials, target, os.path.join(base, "checkpoint"))
    q.awaitTermination()
    return merge_bucket_partials(current_partials(spark, base, _bucket_partial_ddl(), combine_bucket_partials, every))


# --- de-duplicated ping points -------------------------------------------------------------


def stream_dedupe_points(spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Append each ping point key once to a Parquet table, across restarts."""
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    base = out or output_dir(spark, root, "stream_dedupe_points")
    table = os.path.join(base, "points")
    stream = table_stream(spark, root, PING, files_per_batch).dropDuplicates(list(POINT_KEY))
    q = (
        stream.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", os.path.join(base, "checkpoint"))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    cols = ["time", "datasource", "ExecutionId", "ExperimentId", "host", "iteration", "delay_ms", "Success"]
    return spark.read.parquet(table).select(*cols)


# --- syslog severity counts ----------------------------------------------------------------


def severity_partials(batch: DataFrame) -> DataFrame:
    """Per experiment, hour and normalised severity: messages in a batch."""
    hour = bucket_start("time", 3600.0)
    return batch.groupBy(
        F.col("ExecutionId").alias("experiment_id"), hour.alias("hour"), F.lower(F.trim(F.col("severity"))).alias("severity")
    ).agg(F.count(F.lit(1)).alias("messages"))


def combine_severity_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("experiment_id", "hour", "severity").agg(F.sum("messages").cast("bigint").alias("messages"))


def stream_syslog_severity_counts(
    spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = None, every: int = 64
) -> DataFrame:
    """Count syslog messages per experiment, hour and severity from the log read as a stream."""
    base = out or output_dir(spark, root, "stream_syslog_severity")
    target = os.path.join(base, "partials")
    q = write_partials(table_stream(spark, root, SYSLOG, files_per_batch), severity_partials, target, os.path.join(base, "checkpoint"))
    q.awaitTermination()
    ddl = "experiment_id string, hour timestamp, severity string, messages bigint"
    return combine_severity_partials(current_partials(spark, base, ddl, combine_severity_partials, every))


# --- execution progress --------------------------------------------------------------------


def progress_partials(batch: DataFrame) -> DataFrame:
    """Per experiment and iteration: points and latest time in a batch."""
    return with_experiment_id(batch).groupBy("experiment_id", "iteration").agg(
        F.count(F.lit(1)).alias("points"), F.max("time").alias("last_time")
    )


def merge_progress(partials: DataFrame) -> DataFrame:
    return partials.groupBy("experiment_id").agg(
        F.sum("points").cast("bigint").alias("points"),
        F.count_distinct("iteration").alias("iterations"),
        F.max("iteration").alias("last_iteration"),
        F.max("last_time").alias("last_time"),
    )


def combine_progress_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("experiment_id", "iteration").agg(
        F.sum("points").cast("bigint").alias("points"), F.max("last_time").alias("last_time")
    )


def stream_execution_progress(
    spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = None, every: int = 64
) -> DataFrame:
    """How far each experiment has run, from throughput points read as a stream."""
    base = out or output_dir(spark, root, "stream_execution_progress")
    target = os.path.join(base, "partials")
    q = write_partials(table_stream(spark, root, THROUGHPUT, files_per_batch), progress_partials, target, os.path.join(base, "checkpoint"))
    q.awaitTermination()
    ddl = "experiment_id string, iteration bigint, points bigint, last_time bigint"
    return merge_progress(current_partials(spark, base, ddl, combine_progress_partials, every))


__all__ = [
    "bucket_partials",
    "merge_bucket_partials",
    "stream_bucket_means",
    "stream_dedupe_points",
    "stream_execution_progress",
    "stream_syslog_severity_counts",
    "table_stream",
]
