"""Jobs about single iterations: their plan, their timeline, faults and pings.

An execution's plan says when each iteration was launched and how long it was
meant to run.  Planned times can overlap, so a point belongs to the latest
iteration launched before it whose planned end it precedes.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpilens.functions.columns import col, experiment_id, nan_to_null, with_experiment_id
from kpilens.plans.statistics_jobs import iteration_statistics
from kpilens.session import output_dir
from kpilens.sources.tables import ITERATION_PLAN, KPI_TABLES, PING, SYSLOG, read_table, table_path

ERRORS = ("emerg", "alert", "crit", "err", "error")
WARNINGS = ("warning", "warn")


def with_planned_iteration(points: DataFrame, plan: DataFrame, experiment: str, name: str) -> DataFrame:
    """Adds ``name``, the iteration planned for a point's experiment and time, null without one.

    The plan is folded to one row per execution first (as many entries as it
    has iterations), so the join neither repeats a point nor compares ranges
    between tables, and a hot experiment can be split.
    """
    launched = F.collect_set(F.struct("planned_start", "iteration", "planned_end")).alias("_plans")
    plans = plan.groupBy(F.col("ExecutionId").alias("_planned")).agg(launched)
    current = F.expr("array_max(filter(_plans, p -> p.planned_start <= time and time < p.planned_end)).iteration")
    joined = points.join(plans, F.col(experiment) == F.col("_planned"), "left")
    return joined.withColumn(name, current).drop("_plans", "_planned")


def fill_missing_iterations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Gives points without an iteration, common on legacy agents, the one planned for their time.

    Writes each KPI table with its columns, the filled ``iteration`` and
    ``iteration_filled`` to a new folder that other jobs can take as their
    dataset root, and returns what was written.
    """
    folder = out or os.path.join(output_dir(spark, root, "filled_iterations"), uuid.uuid4().hex)
    plan = read_table(spark, root, ITERATION_PLAN)
    parts = []
    for table in KPI_TABLES:
        points = read_table(spark, root, table)
        planned = with_planned_iteration(points.withColumn("_experiment", experiment_id(points)), plan, "_experiment", "_iteration")
        filled = planned.select(
            *[F.coalesce("iteration", "_iteration").alias(c) if c == "iteration" else col(c) for c in points.columns],
            (F.col("iteration").isNull() & F.col("_iteration").isNotNull()).alias("iteration_filled"),
        )
        filled.write.parquet(table_path(folder, table))
        written = read_table(spark, folder, table)
        parts.append(
            written.select(
                F.lit(table).alias("measurement"), experiment_id(written).alias("experiment_id"), "time", "iteration",
                F.col("iteration_filled").alias("filled"),
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def iteration_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Start, end and duration of every iteration beside its plan, to spot truncated or overlapping ones."""
    tables = [with_experiment_id(read_table(spark, root, t)).select("experiment_id", "iteration", "time") for t in KPI_TABLES]
    points = tables[0].unionByName(tables[1]).unionByName(tables[2]).filter("iteration is not null")
    spans = points.groupBy("experiment_id", "iteration").agg(
        F.count(F.lit(1)).alias("points"), F.min("time").alias("start_time"), F.max("time").alias("end_time")
    )
    # by start, an iteration meets an earlier one that has not ended or a later one that starts before its end
    order = Window.partitionBy("experiment_id").orderBy("start_time", "iteration")
    ended = F.max("end_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    following = F.lead("start_time").over(order)
    meets = F.coalesce(ended >= F.col("start_time"), F.lit(False)) | F.coalesce(following <= F.col("end_time"), F.lit(False))
    plan = read_table(spark, root, ITERATION_PLAN).groupBy(F.col("ExecutionId").alias("experiment_id"), "iteration").agg(
        F.min("planned_start").alias("planned_start"), F.max("planned_end").alias("planned_end")
    )
    both = spans.withColumn("overlaps", meets).join(plan, ["experiment_id", "iteration"], "full")
    return both.select(
        "experiment_id", "iteration", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"), "start_time", "end_time",
        (F.col("end_time") - F.col("start_time")).alias("duration_ns"), "planned_start", "planned_end",
        (F.col("planned_end") - F.col("end_time")).alias("missing_ns"), "overlaps",
    )


def syslog_errors_per_iteration(spark: SparkSession, root: str) -> DataFrame:
    """Errors and warnings per iteration beside its mean throughput, to see whether faults cost throughput.

    Messages outside every planned iteration are counted under a null iteration.
    """
    severity = F.lower(F.trim("severity"))
    messages = (
        read_table(spark, root, SYSLOG)
        .filter(F.col("ExecutionId").isNotNull() & severity.isin(*ERRORS, *WARNINGS))
        .select(F.col("ExecutionId").alias("experiment_id"), "time", severity.isin(*ERRORS).alias("error"))
    )
    faults = (
        with_planned_iteration(messages, read_table(spark, root, ITERATION_PLAN), "experiment_id", "iteration")
        .groupBy("experiment_id", "iteration")
        .agg(F.count_if("error").alias("errors"), F.count_if(~F.col("error")).alias("warnings"))
    )
    means = iteration_statistics(spark, root).select("experiment_id", "iteration", F.col("mean").alias("throughput_mean"))
    # grouping, unlike a join, keeps the null iterations together
    return (
        faults.unionByName(means, allowMissingColumns=True)
        .groupBy("experiment_id", "iteration")
        .agg(
            F.coalesce(F.sum("errors"), F.lit(0)).cast("bigint").alias("errors"),
            F.coalesce(F.sum("warnings"), F.lit(0)).cast("bigint").alias("warnings"),
            F.max("throughput_mean").alias("throughput_mean"),
        )
    )


def ping_loss_and_jitter(spark: SparkSession, root: str) -> DataFrame:
    """Share of lost pings and mean change between neighbouring delays, per experiment and iteration.

    Delays are compared within one host's series; values of equal time count
    once, as their mean.
    """
    pings = with_experiment_id(read_table(spark, root, PING)).filter("iteration is not null")
    moments = pings.groupBy("experiment_id", "iteration", "host", "time").agg(
        F.count("Success").alias("pings"), F.count_if(~F.col("Success")).alias("lost"), F.avg(nan_to_null(F.col("delay_ms"))).alias("delay")
    )
    earlier = Window.partitionBy("experiment_id", "iteration", "host").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    steps = moments.withColumn("step", F.abs(F.col("delay") - F.last("delay", ignorenulls=True).over(earlier)))
    return steps.groupBy("experiment_id", "iteration").agg(
        F.sum("pings").alias("pings"), F.try_divide(F.sum("lost"), F.sum("pings")).alias("loss_ratio"), F.avg("step").alias("jitter_ms")
    )
