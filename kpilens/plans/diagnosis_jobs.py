"""Jobs that look for causes: lost coverage, changed setups, radio quality, faulty imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kpilens.functions.columns import NS_PER_SECOND, nan_to_null, q, with_experiment_id
from kpilens.operators.nearest import match_nearest
from kpilens.operators.shifts import find_level_shifts
from kpilens.plans.frames import build_experiment_frames, reusable
from kpilens.plans.iteration_jobs import ERRORS
from kpilens.plans.metadata_jobs import current_executions
from kpilens.sources.tables import (
    ALL_FIELDS,
    ITERATION_PLAN,
    KPI_TABLES,
    METADATA,
    PING,
    PING_FIELDS,
    RESOURCE,
    RESOURCE_FIELDS,
    SYSLOG,
    TARGET,
    THROUGHPUT,
    THROUGHPUT_FIELDS,
    read_table,
)

BAND_DB = 5
MINUTE_NS = 60 * NS_PER_SECOND


def match_nearest_points(spark: SparkSession, root: str) -> DataFrame:
    """Every throughput point with the device, radio and ping readings nearest in time, at most a second away.

    Agents sample at different moments, so points a few milliseconds apart often
    fall into different one-second buckets.
    """
    points = with_experiment_id(read_table(spark, root, THROUGHPUT))
    points = points.select("experiment_id", "time", *[nan_to_null(F.col(f)).alias(f) for f in THROUGHPUT_FIELDS])
    readings = [with_experiment_id(read_table(spark, root, t)) for t in (RESOURCE, PING)]
    resource, ping = (r.select("experiment_id", "time", *f) for r, f in zip(readings, (RESOURCE_FIELDS, PING_FIELDS)))
    return match_nearest(points, resource.unionByName(ping, allowMissingColumns=True), [*RESOURCE_FIELDS, *PING_FIELDS])


def level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each KPI's level changed most in each run, to spot handovers, throttling or a setup changed midway."""
    return find_level_shifts(reusable(build_experiment_frames(spark, root)), ALL_FIELDS)


def ping_outages(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken run of failed pings on one host, with radio quality and logged errors meanwhile.

    Failed pings belong to the same outage if the host's next successful ping is
    the same.  Outages meet radio readings and log messages minute by minute, so
    no experiment's points are compared with all its outages.
    """
    pings = with_experiment_id(read_table(spark, root, PING)).where("Success IS NOT NULL")
    moments = pings.groupBy("experiment_id", "host", "time").agg(F.bool_or("Success").alias("ok"))
    backwards = Window.partitionBy("experiment_id", "host").orderBy(F.desc("time"))
    following = F.last(F.when(F.col("ok"), F.col("time")), ignorenulls=True).over(backwards)
    key = ["experiment_id", "host", "recovered_time"]
    outages = moments.withColumn("recovered_time", following).where("NOT ok").groupBy(*key).agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"), F.count("*").alias("failed_pings")
    )
    radio = with_experiment_id(read_table(spark, root, RESOURCE)).select("experiment_id", "time", nan_to_null(F.col("SNR")).alias("snr"))
    errors = read_table(spark, root, SYSLOG).where(F.lower(F.trim("severity")).isin(*ERRORS))
    errors = errors.select(F.col("ExecutionId").alias("experiment_id"), "time", F.lit(1).alias("error"))
    marks = radio.where("snr IS NOT NULL").unionByName(errors, allowMissingColumns=True).withColumn("minute", F.floor(F.col("time") / MINUTE_NS))
    # the last nanosecond that belongs to the outage
    through = F.coalesce(F.col("recovered_time") - 1, F.col("end_time"))
    minutes = F.explode(F.sequence(F.floor(F.col("start_time") / MINUTE_NS), F.floor(through / MINUTE_NS)))
    spans = outages.withColumn("through", through).withColumn("minute", minutes)
    meanwhile = F.col("time").between(F.col("start_time"), F.col("through"))
    joined = spans.alias("o").join(marks.alias("m"), (F.col("o.experiment_id") == F.col("m.experiment_id")) & (F.col("o.minute") == F.col("m.minute")) & meanwhile, "left")
    fields = ["start_time", "end_time", "failed_pings"]
    found = joined.groupBy(*[F.col(f"o.{c}") for c in [*key, *fields]]).agg(F.median("snr").alias("snr"), F.count("error").alias("errors"))
    usual = radio.groupBy("experiment_id").agg(F.median("snr").alias("usual_snr"))
    return found.join(usual, "experiment_id", "left").select(
        "experiment_id", "host", "start_time", "end_time", "recovered_time", "failed_pings", "snr", "usual_snr", "errors"
    )


def throughput_by_signal(spark: SparkSession, root: str) -> DataFrame:
    """Throughput of each network at equal radio quality, in bands of 5 dB.

    Every experiment counts once in a band, by its median, so a long run weighs
    no more than a short one.
    """
    frames = build_experiment_frames(spark, root).where(F.col("SNR").isNotNull() & F.col(TARGET).isNotNull())
    band = (F.floor(F.round("SNR", 6) / BAND_DB) * BAND_DB).cast("double")
    runs = frames.groupBy("experiment_id", band.alias("snr_from")).agg(F.count("*").alias("buckets"), F.median(TARGET).alias("typical"))
    networks = current_executions(spark, root).select(F.col("ExecutionId").alias("experiment_id"), F.col("Network").alias("network"))
    return runs.join(networks, "experiment_id", "left").groupBy("network", "snr_from").agg(
        F.count("*").alias("experiments"), F.sum("buckets").alias("buckets"), F.avg("typical").alias("throughput_kbps")
    )


def profile_columns(table: DataFrame, group: str) -> DataFrame:
    """Per ``group`` and other column: points, nulls, NaNs, distinct values and the range of numbers.

    Equal values are counted together first, so common ones are combined before
    the exchange and no task needs all values of a column.
    """
    entries = []
    for f in table.schema.fields:
        if f.name == group:
            continue
        name = q(f.name)
        number = f"double({name})" if isinstance(f.dataType, T.NumericType) else "double(null)"
        nan = f"coalesce(isnan({name}), false)" if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else "false"
        # adding zero turns -0 into 0
        text = f"string({name} + 0)" if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else f"string({name})"
        label = f.name.replace("\\", "\\\\").replace("'", "\\'")
        entries.append(f"named_struct('field', '{label}', 'value', {text}, 'nan', {nan}, 'number', {number})")
    values = table.select(group, F.expr(f"inline(array({', '.join(entries)}))")).groupBy(group, "field", "value", "nan").agg(
        F.count("*").alias("n"), F.first("number").alias("number")
    )
    real, number = F.col("value").isNotNull() & ~F.col("nan"), F.when(~F.col("nan"), F.col("number"))
    return values.groupBy(group, "field").agg(
        F.sum("n").alias("points"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("nan"), F.col("n"))), F.lit(0)).alias("nans"),
        F.count_if(real).alias("distinct_values"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
    )


def profile_measurements(spark: SparkSession, root: str) -> DataFrame:
    """Missing values, distinct values and range of every stored column per datasource, to judge an import."""
    out = None
    for name in (*KPI_TABLES, SYSLOG, METADATA, ITERATION_PLAN):
        profile = profile_columns(read_table(spark, root, name), "datasource").select(F.lit(name).alias("measurement"), "*")
        out = profile if out is None else out.unionByName(profile)
    return out
