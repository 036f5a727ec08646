"""Jobs over raw measurement points: selection, access scoping and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.functions.columns import with_experiment_id
from kpilens.operators import filters as fl
from kpilens.sources.tables import GRANTS, RESOURCE, TARGET, THROUGHPUT, THROUGHPUT_FIELDS, read_table

LANDING_EXPERIMENT = "52"


def filter_experiment(spark: SparkSession, root: str, experiment: str = "52") -> DataFrame:
    """Throughput points of one experiment, matched exactly under either id tag."""
    return fl.filter_experiment(read_table(spark, root, THROUGHPUT), experiment)


def filter_experiment_regex(spark: SparkSession, root: str, pattern: str = "52") -> DataFrame:
    """Throughput points whose id tags match an unanchored regular expression."""
    return fl.filter_experiment_regex(read_table(spark, root, THROUGHPUT), pattern)


def select_fields(spark: SparkSession, root: str, fields=("dl_ack_count", "dl_byte_count")) -> DataFrame:
    """Time and the named throughput fields."""
    return fl.select_fields(read_table(spark, root, THROUGHPUT), list(fields))


def filter_clause(spark: SparkSession, root: str, condition: str = "dl_avg_thput_kbps > 10000") -> DataFrame:
    """Throughput points satisfying a caller's condition, applied before any bucketing."""
    return fl.filter_clause(read_table(spark, root, THROUGHPUT), condition)


def allowed_experiments(grants: DataFrame, user: str, landing: str | None = LANDING_EXPERIMENT) -> DataFrame:
    """Ids a user may see: valid grants (user name trimmed, lower-cased) plus the landing experiment."""
    mine = grants.filter(
        (F.lower(F.trim(F.col("user_name"))) == F.lit(user.strip().lower())) & F.col("revoked_at").isNull()
    ).select(F.col("ExecutionId").alias("experiment_id"))
    if landing is not None:
        spark = grants.sparkSession
        mine = mine.unionByName(spark.createDataFrame([(landing,)], "experiment_id string"))
    return mine.distinct()


def scope_experiments(spark: SparkSession, root: str, user: str = "tester001", landing: str = LANDING_EXPERIMENT) -> DataFrame:
    """Throughput points of the experiments a user may see."""
    allowed = allowed_experiments(read_table(spark, root, GRANTS), user, landing)
    return fl.scope_experiments(read_table(spark, root, THROUGHPUT), allowed)


def numeric_features(spark: SparkSession, root: str, target: str = TARGET, drop=("dl_byte_count",)) -> DataFrame:
    """Throughput rows as numeric features plus ``label``."""
    return fl.numeric_features(read_table(spark, root, THROUGHPUT), target, list(drop))


def drop_constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, which throughput fields hold at most one distinct value."""
    pts = with_experiment_id(read_table(spark, root, THROUGHPUT))
    return fl.constant_columns(pts, THROUGHPUT_FIELDS)


def drop_incomplete_rows(spark: SparkSession, root: str, fields=("available_ram_mb", "used_cpu_pct", "SNR", "RSSI")) -> DataFrame:
    """Resource-agent rows with every kept field present."""
    return fl.drop_incomplete_rows(read_table(spark, root, RESOURCE), list(fields))


def zero_fill(spark: SparkSession, root: str) -> DataFrame:
    """Throughput points with missing fields replaced by zero."""
    return fl.zero_fill(read_table(spark, root, THROUGHPUT), THROUGHPUT_FIELDS)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Throughput fields standardised per experiment (population deviation)."""
    pts = with_experiment_id(read_table(spark, root, THROUGHPUT)).select("experiment_id", "time", *THROUGHPUT_FIELDS)
    return fl.standardize(pts, THROUGHPUT_FIELDS)
