"""Experiment frames: the bucketed wide tables every analysis starts from.

``throughput_frame`` is the one-second mean of the throughput fields per
experiment; ``merged_frame`` merges all three KPI measurements into one wide
row per experiment and bucket.  ``experiment_frames`` adds MAD outlier removal
and persists the result, keyed by experiment and time, so later jobs read a
written table instead of recomputing the lineage.

Most analyses use a frame in several branches (a per-experiment statistic
joined back onto its rows, a position count joined back, ...).  Frames are
therefore checkpointed to the session's shared checkpoint folder right after
they are built: the raw points are scanned and aggregated once per job, and
every branch reads the small written frame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.functions.columns import with_experiment_id
from kpilens.operators.outliers import remove_outliers
from kpilens.operators.timeseries import bucket_mean, match_experiment
from kpilens.session import output_dir, scratch_dir
from kpilens.sources.tables import (
    ALL_FIELDS,
    FIELDS,
    KPI_TABLES,
    THROUGHPUT,
    THROUGHPUT_FIELDS,
    read_table,
)


def throughput_points(spark: SparkSession, root: str, experiments: Sequence[str] | None = None) -> DataFrame:
    """Throughput points with ``experiment_id``; optionally only some experiments (pushed to the scan)."""
    df = read_table(spark, root, THROUGHPUT)
    if experiments is not None:
        df = df.filter(match_experiment(experiments))
    return with_experiment_id(df)


def reusable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Cuts the lineage, so branches that reuse the frame do not rescan the raw
    points, and a lost executor recomputes from the checkpoint, not the scan.
    """
    scratch_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def throughput_frame(
    spark: SparkSession,
    root: str,
    experiments: Sequence[str] | None = None,
    width_seconds: float = 1.0,
    checkpoint: bool = True,
) -> DataFrame:
    """Per experiment and bucket, the mean of each throughput field."""
    pts = throughput_points(spark, root, experiments)
    frame = bucket_mean(pts, THROUGHPUT_FIELDS, ("experiment_id",), "time", width_seconds)
    return reusable(frame) if checkpoint else frame


def merged_frame(
    spark: SparkSession,
    root: str,
    tables: Sequence[str] = KPI_TABLES,
    fields: dict[str, Sequence[str]] | None = None,
    experiments: Sequence[str] | None = None,
    width_seconds: float = 1.0,
    checkpoint: bool = True,
) -> DataFrame:
    """One wide row per experiment and bucket holding any point of the tables.

    Each field is the mean of its values in the bucket (booleans as 0/1).  The
    tables are stacked by name first and aggregated once, so the merge costs
    one shuffle instead of a join per table.
    """
    fields = fields or {t: FIELDS[t] for t in tables}
    stacked = None
    for t in tables:
        df = read_table(spark, root, t)
        if experiments is not None:
            df = df.filter(match_experiment(experiments))
        df = with_experiment_id(df).select("experiment_id", "time", *[F.col(f"`{f}`") for f in fields[t]])
        stacked = df if stacked is None else stacked.unionByName(df, allowMissingColumns=True)
    wanted = [f for t in tables for f in fields[t]]
    frame = bucket_mean(stacked, wanted, ("experiment_id",), "time", width_seconds)
    return reusable(frame) if checkpoint else frame


def build_experiment_frames(spark: SparkSession, root: str, mode: str = "mad") -> DataFrame:
    """Merged frames of all experiments with outlier buckets removed (not persisted)."""
    frame = merged_frame(spark, root)
    return remove_outliers(frame, ALL_FIELDS, mode)


def experiment_frames(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every experiment's cleaned frame, keyed by (experiment_id, time), and read it back.

    Range partitioning on (experiment, time) clusters each experiment into
    few files, so per-experiment readers prune, while a long experiment still
    spreads over several writers.
    """
    path = out or output_dir(spark, root, "experiment_frames")
    frames = build_experiment_frames(spark, root)
    (
        frames.repartitionByRange("experiment_id", "time")
        .sortWithinPartitions("experiment_id", "time")
        .write.mode("overwrite")
        .parquet(path)
    )
    return spark.read.parquet(path)
