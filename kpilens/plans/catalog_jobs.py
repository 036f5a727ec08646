"""What the stored data holds: datasources, measurements, experiments and KPI columns.

Every listing is a distinct or grouped aggregation, computed on the executors
with partial aggregation, so the shuffle carries one row per distinct value
per input partition rather than the points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilens.functions.columns import ID_TAGS, as_double, with_experiment_id
from kpilens.session import output_dir
from kpilens.sources.tables import (
    BOOKKEEPING,
    KPI_TABLES,
    METADATA,
    POINT_TABLES,
    RESOURCE,
    PING,
    read_table,
    scan_measurements as _scan,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def scan_measurements(spark: SparkSession, root: str, measurements=(RESOURCE, PING)) -> DataFrame:
    """The named measurements as one table with the union of their columns."""
    return _scan(spark, root, list(measurements))


def list_datasources(spark: SparkSession, root: str, tables=(*POINT_TABLES, METADATA)) -> DataFrame:
    """Distinct (datasource, measurement) pairs holding at least one point."""
    return _union(
        [read_table(spark, root, t).select("datasource").distinct().withColumn("measurement", F.lit(t)) for t in tables]
    )


def point_ids(df: DataFrame) -> DataFrame:
    """Each point's distinct non-null id tags as ``experiment_id`` (a point may belong to two ids)."""
    tags = [F.col(t) for t in ID_TAGS if t in df.columns]
    ids = F.array_distinct(F.filter(F.array(*tags), lambda x: x.isNotNull()))
    return df.withColumn("experiment_id", F.explode(ids))


def experiments_for_measurement(spark: SparkSession, root: str, tables=POINT_TABLES) -> DataFrame:
    """Per measurement, the distinct experiment ids among its points (exact text)."""
    parts = []
    for t in tables:
        df = read_table(spark, root, t)
        tags = [F.col(c) for c in ID_TAGS if c in df.columns]
        ids = df.select(F.explode(F.array(*tags)).alias("experiment_id")).filter(F.col("experiment_id").isNotNull())
        parts.append(ids.distinct().select(F.lit(t).alias("measurement"), "experiment_id"))
    return _union(parts)


def list_experiments(spark: SparkSession, root: str, tables=POINT_TABLES) -> DataFrame:
    """Every experiment id under either id tag, sorted as text."""
    return experiments_for_measurement(spark, root, tables).select("experiment_id").distinct().orderBy("experiment_id")


def experiment_catalog(spark: SparkSession, root: str, tables=POINT_TABLES) -> DataFrame:
    """Per experiment id and measurement: points, first and last time (ns)."""
    parts = []
    for t in tables:
        raw = read_table(spark, root, t)
        df = point_ids(raw.select(*[c for c in ("time", *ID_TAGS) if c in raw.columns]))
        parts.append(
            df.groupBy("experiment_id")
            .agg(
                F.count(F.lit(1)).alias("points"),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
            )
            .withColumn("measurement", F.lit(t))
        )
    return _union(parts).select("experiment_id", "measurement", "points", "first_time", "last_time")


def measurements_for_experiment(spark: SparkSession, root: str, tables=KPI_TABLES) -> DataFrame:
    """Per experiment, the visible measurements holding its points, with point counts."""
    return experiment_catalog(spark, root, tables).select("experiment_id", "measurement", "points")


def refresh_experiment_catalog(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuild the experiment catalog table (overwrite) and return it as written.

    The catalog is derived from the point tables alone, so rerunning after a
    stop simply replaces it with the same rows.
    """
    path = out or output_dir(spark, root, "experiment_catalog")
    experiment_catalog(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def discover_kpis(spark: SparkSession, root: str, tables=KPI_TABLES, exclude=BOOKKEEPING) -> DataFrame:
    """Per experiment, KPI columns with at least one non-null, non-NaN value, and their table."""
    parts = []
    for t in tables:
        df = read_table(spark, root, t)
        types = {f.name: f.dataType for f in df.schema.fields}
        cands = [c for c in df.columns if c not in exclude]
        counts = with_experiment_id(df).groupBy("experiment_id").agg(
            *[F.count(as_double(c, types[c]) if _numeric(types[c]) else F.col(f"`{c}`")).alias(c) for c in cands]
        )
        long = counts.unpivot(["experiment_id"], [F.col(f"`{c}`") for c in cands], "kpi", "n")
        parts.append(long.filter("n > 0").select("experiment_id", "kpi", F.lit(t).alias("measurement")))
    return _union(parts)


def _numeric(dt) -> bool:
    return isinstance(dt, (T.NumericType, T.BooleanType))
