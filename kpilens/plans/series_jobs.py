"""Jobs over bucketed experiment series: bucketing, alignment, paging and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.functions.columns import as_double, bucket_start, with_experiment_id
from kpilens.operators import filters as fl
from kpilens.operators import outliers as ol
from kpilens.operators import timeseries as ts
from kpilens.plans.frames import reusable, throughput_frame
from kpilens.plans.metadata_jobs import current_executions
from kpilens.sources.tables import FIELDS, KPI_TABLES, PING, THROUGHPUT, THROUGHPUT_FIELDS, read_table


def bucket_mean(spark: SparkSession, root: str, width_seconds: float = 1.0) -> DataFrame:
    """One-second means of the throughput fields per experiment."""
    return throughput_frame(spark, root, width_seconds=width_seconds)


def rebase_time(spark: SparkSession, root: str) -> DataFrame:
    """Each throughput bucket as elapsed microseconds since its experiment's first bucket."""
    return ts.rebase_time(throughput_frame(spark, root)).select("experiment_id", "time", "elapsed_us")


def kpi_series(spark: SparkSession, root: str) -> DataFrame:
    """Each experiment's throughput frame as one time-ordered series per KPI."""
    return ts.kpi_series(throughput_frame(spark, root), THROUGHPUT_FIELDS)


def _kpi_points(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: with_experiment_id(read_table(spark, root, t)) for t in KPI_TABLES}


def synchronize_merge(spark: SparkSession, root: str) -> DataFrame:
    """The three KPI measurements joined on shared one-second buckets, last point of each."""
    return ts.synchronize_merge(_kpi_points(spark, root), FIELDS)


def keep_last_per_bucket(spark: SparkSession, root: str) -> DataFrame:
    """The last ping point of each experiment and second."""
    pts = with_experiment_id(read_table(spark, root, PING))
    return ts.keep_last_per_bucket(pts, FIELDS[PING])


def synchronize_filter(spark: SparkSession, root: str) -> DataFrame:
    """Points of the three KPI measurements lying in buckets shared by all three."""
    return ts.synchronize_filter(_kpi_points(spark, root))


def align_experiments(spark: SparkSession, root: str, a: str = "52", b: str = "520") -> DataFrame:
    """Two experiments' throughput means paired on elapsed time."""
    frames = throughput_frame(spark, root, [a, b])
    frame_a = frames.filter(F.col("experiment_id") == a)
    frame_b = frames.filter(F.col("experiment_id") == b)
    return ts.align_experiments(frame_a, frame_b, THROUGHPUT_FIELDS)


def limit_offset(spark: SparkSession, root: str, experiment: str = "52", limit: int = 100, offset: int = 10) -> DataFrame:
    """A page of one experiment's raw points per measurement, in time order."""
    parts = []
    for t in KPI_TABLES:
        pts = fl.filter_experiment(read_table(spark, root, t), experiment).select("time")
        page = ts.limit_offset(pts, limit, offset)
        parts.append(page.select(F.lit(t).alias("measurement"), "position", "time"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def tail_split(spark: SparkSession, root: str, test_share: float = 0.2) -> DataFrame:
    """Last fifth of each experiment's buckets, by time, marked as test rows."""
    return ts.tail_split(throughput_frame(spark, root), test_share).select("experiment_id", "time", "is_test")


def union_experiments(spark: SparkSession, root: str, requested=("520", "52", "520")) -> DataFrame:
    """Requested experiments' frames stacked in request order, repeats kept."""
    frame = throughput_frame(spark, root, list(set(requested)))
    stacked = ts.union_experiments(frame, list(requested))
    return stacked.orderBy("request_order", "time")


def flag_outliers_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Throughput buckets flagged by the three-sigma rule."""
    flagged = ol.flag_outliers_zscore(throughput_frame(spark, root), THROUGHPUT_FIELDS)
    return flagged.select("experiment_id", "time", "outliers")


def flag_outliers_mad(spark: SparkSession, root: str) -> DataFrame:
    """Throughput buckets flagged by the robust (MAD) rule."""
    flagged = ol.flag_outliers_mad(throughput_frame(spark, root), THROUGHPUT_FIELDS)
    return flagged.select("experiment_id", "time", "outliers")


def remove_outliers(spark: SparkSession, root: str, mode: str = "zscore") -> DataFrame:
    """Throughput frames without the buckets the chosen rule flags."""
    return ol.remove_outliers(throughput_frame(spark, root), THROUGHPUT_FIELDS, mode)


def outlier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Buckets each outlier rule would remove, per experiment."""
    frame = throughput_frame(spark, root)
    parts = []
    for method, fn in (("zscore", ol.flag_outliers_zscore), ("mad", ol.flag_outliers_mad)):
        flagged = fn(frame, THROUGHPUT_FIELDS)
        parts.append(
            flagged.groupBy("experiment_id")
            .agg(F.count(F.lit(1)).alias("buckets"), F.count_if("outliers").alias("flagged"))
            .withColumn("method", F.lit(method))
        )
    out = parts[0].unionByName(parts[1])
    return out.select(
        "experiment_id", "method", "buckets", F.col("flagged").cast("bigint"), (F.col("flagged") / F.col("buckets")).alias("share")
    )


def experiment_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment: metadata, recorded iterations, volume and outlier share, to spot broken runs.

    The raw points are aggregated once, per (experiment, iteration, second)
    with sums and counts; point volume, distinct iterations and the bucket
    frame (sum over count per second) all derive from that small table.
    """
    types = {f.name: f.dataType for f in read_table(spark, root, THROUGHPUT).schema.fields}
    pts = with_experiment_id(read_table(spark, root, THROUGHPUT))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(THROUGHPUT_FIELDS):
        v = as_double(f, types[f])
        aggs += [F.sum(v).alias(f"_s{i}"), F.count(v).alias(f"_c{i}")]
    partial = reusable(pts.groupBy("experiment_id", "iteration", bucket_start("time").alias("time")).agg(*aggs))
    volume = partial.groupBy("experiment_id").agg(
        F.sum("_rows").cast("bigint").alias("points"), F.count_distinct("iteration").alias("recorded_iterations")
    )
    frame = partial.groupBy("experiment_id", "time").agg(
        *[F.try_divide(F.sum(f"_s{i}"), F.sum(f"_c{i}")).alias(f) for i, f in enumerate(THROUGHPUT_FIELDS)]
    )
    flagged = ol.flag_outliers_zscore(frame, THROUGHPUT_FIELDS)
    buckets = flagged.groupBy("experiment_id").agg(
        F.count(F.lit(1)).alias("buckets"), F.count_if("outliers").cast("bigint").alias("outlier_buckets")
    )
    meta = current_executions(spark, root).select(
        F.col("ExecutionId").alias("experiment_id"),
        F.col("Network").alias("network"),
        F.col("Verdict").alias("verdict"),
        F.col("Iterations").alias("planned_iterations"),
    )
    out = volume.join(buckets, "experiment_id", "left").join(meta, "experiment_id", "left")
    complete = F.when(F.col("planned_iterations").isNotNull(), F.col("recorded_iterations") == F.col("planned_iterations"))
    return out.select(
        "experiment_id",
        "network",
        "verdict",
        "planned_iterations",
        "recorded_iterations",
        "points",
        "buckets",
        "outlier_buckets",
        complete.alias("complete"),
    )
