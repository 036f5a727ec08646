"""Correlation jobs over each experiment's merged one-second frame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.operators import correlation as cr
from kpilens.operators import lags
from kpilens.operators import outliers as ol
from kpilens.operators import timeseries as ts
from kpilens.plans.frames import build_experiment_frames, merged_frame, reusable
from kpilens.sources.tables import ALL_FIELDS, FIELDS, RESOURCE, TARGET, THROUGHPUT


def correlate_fields(spark: SparkSession, root: str, method: str = "pearson") -> DataFrame:
    """Correlation matrix of all fields of each experiment's merged frame."""
    return cr.correlation_matrix(merged_frame(spark, root), ALL_FIELDS, method)


def correlate_pearson(spark: SparkSession, root: str) -> DataFrame:
    return correlate_fields(spark, root, "pearson")


def correlate_spearman(spark: SparkSession, root: str) -> DataFrame:
    return correlate_fields(spark, root, "spearman")


def correlate_kendall(spark: SparkSession, root: str) -> DataFrame:
    return correlate_fields(spark, root, "kendall")


def approx_correlate_kendall(spark: SparkSession, root: str) -> DataFrame:
    """Kendall matrix from quantile-block grids, for very long experiments."""
    return correlate_fields(spark, root, "approx_kendall")


def correlate_experiments(spark: SparkSession, root: str, a: str = "52", b: str = "520", method: str = "pearson") -> DataFrame:
    """Each field of experiment ``a`` against the same field of ``b``, paired on elapsed time."""
    frames = merged_frame(spark, root, experiments=[a, b])
    fa = frames.filter(F.col("experiment_id") == a)
    fb = frames.filter(F.col("experiment_id") == b)
    aligned = ts.align_experiments(fa, fb, ALL_FIELDS)
    names = spark.createDataFrame([(f,) for f in ALL_FIELDS], "field string")
    return names.join(cr.correlate_paired(aligned, method), "field", "left").select("field", "correlation")


def correlate_with_lag(spark: SparkSession, root: str, most: int = 30) -> DataFrame:
    """Downlink throughput against every other field up to ``most`` seconds earlier and later, outlier buckets removed.

    A peak away from lag 0 tells of a delayed effect or of agents whose clocks differ.
    """
    frame = reusable(build_experiment_frames(spark, root))
    return lags.correlate_with_lag(frame, TARGET, [f for f in ALL_FIELDS if f != TARGET], most)


def prune_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The Pearson matrices without fields that have no defined correlation."""
    return cr.prune_correlations(reusable(correlate_pearson(spark, root)))


def field_correlation_report(
    spark: SparkSession,
    root: str,
    measurements=(THROUGHPUT, RESOURCE),
    name_filter: str = "Thput",
    named=("SNR", "RSSI"),
    outliers: str = "mad",
    method: str = "spearman",
    case_sensitive: bool = False,
) -> DataFrame:
    """Correlation of chosen fields: measurement list, a name filter, outlier removal and a method.

    A field is chosen when its name contains ``name_filter`` or it is named
    explicitly.  Stored field names are lower case (``dl_avg_thput_kbps``),
    so the filter ignores case unless ``case_sensitive`` is set.
    """

    def matches(field: str) -> bool:
        if case_sensitive:
            return name_filter in field
        return name_filter.lower() in field.lower()

    chosen = {m: [f for f in FIELDS[m] if matches(f) or f in named] for m in measurements}
    fields = [f for m in measurements for f in chosen[m]]
    frame = merged_frame(spark, root, tables=list(measurements), fields=chosen)
    clean = reusable(ol.remove_outliers(frame, fields, outliers))
    return cr.correlation_matrix(clean, fields, method)
