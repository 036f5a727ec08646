"""KPI statistics per experiment and iteration.

Samples are one-second bucket means of a KPI per (experiment, iteration,
bucket).  Nine indicators describe each iteration; the test-case figures
average them over iterations with a Student-t confidence half-width.  Every
figure is one grouped aggregation; percentiles use Spark's exact ``percentile``
(linear interpolation between order statistics) or, for very large groups,
``percentile_approx`` whose buffer is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kpilens.functions.columns import as_double, bucket_start, col, with_experiment_id
from kpilens.functions.tdist import t_quantile, t_two_sided_p

# The nine indicators, in report order.
INDICATORS = ("mean", "stddev", "median", "min", "max", "p25", "p75", "p5", "p95")
PERCENTILES = {"median": 0.5, "p25": 0.25, "p75": 0.75, "p5": 0.05, "p95": 0.95}
EXPECTED_ITERATIONS = 25
CONFIDENCE = 0.95


def iteration_samples(
    points: DataFrame,
    kpis: Sequence[str],
    iteration_col: str = "iteration",
    width_seconds: float = 1.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Wide samples: per (experiment, iteration, bucket) the mean of each KPI, apart for each value of ``by``.

    Points without an experiment id or an iteration are dropped.  Buckets in
    which a KPI has no value give null for that KPI.
    """
    types = {f.name: f.dataType for f in points.schema.fields}
    pts = with_experiment_id(points).filter(col(iteration_col).isNotNull())
    return pts.groupBy(
        "experiment_id", col(iteration_col).alias("iteration"), bucket_start("time", width_seconds).alias("time"), *by
    ).agg(*[F.avg(as_double(k, types[k])).alias(k) for k in kpis])


def long_samples(wide: DataFrame, kpis: Sequence[str], keys: Sequence[str] = ("experiment_id", "iteration", "time")) -> DataFrame:
    """Long samples ``(*keys, kpi, value)`` with null values dropped."""
    long = wide.unpivot([col(k) for k in keys], [col(k).cast(T.DoubleType()).alias(k) for k in kpis], "kpi", "value")
    return long.filter(F.col("value").isNotNull())


def _indicator_aggs(value: str = "value", approx: bool = False, accuracy: int = 10000):
    v = F.col(value)
    probs = [PERCENTILES[k] for k in ("median", "p25", "p75", "p5", "p95")]
    if approx:
        pct = F.percentile_approx(v, probs, accuracy)
    else:
        pct = F.percentile(v, F.array(*[F.lit(p) for p in probs]))
    return [
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        pct.alias("_pct"),
    ]


def _with_percentiles(df: DataFrame) -> DataFrame:
    names = ("median", "p25", "p75", "p5", "p95")
    return df.select(*[c for c in df.columns if c != "_pct"], *[F.col("_pct")[i].alias(n) for i, n in enumerate(names)])


def iteration_statistics(samples: DataFrame, keys: Sequence[str] = ("experiment_id", "iteration"), value: str = "value") -> DataFrame:
    """The nine indicators per group of samples (by default per experiment and iteration)."""
    out = _with_percentiles(samples.groupBy(*keys).agg(*_indicator_aggs(value)))
    return out.select(*keys, *INDICATORS)


def approx_iteration_statistics(
    samples: DataFrame, keys: Sequence[str] = ("experiment_id", "iteration"), value: str = "value", accuracy: int = 10000
) -> DataFrame:
    """Exact mean, min and max; percentiles from a bounded sketch (rank error about n / accuracy)."""
    out = _with_percentiles(samples.groupBy(*keys).agg(*_indicator_aggs(value, approx=True, accuracy=accuracy)))
    return out.select(*keys, "mean", "min", "max", "median", "p25", "p75", "p5", "p95")


def test_case_statistics(iteration_stats: DataFrame, keys: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Mean of each indicator over iterations, with a 95% Student-t half-width.

    Iterations weigh equally.  One iteration gives a null interval; a null
    indicator in any iteration makes value and interval null.
    """
    long = iteration_stats.unpivot([col(k) for k in keys], list(INDICATORS), "statistic", "value")
    agg = long.groupBy(*keys, "statistic").agg(
        F.count(F.lit(1)).alias("_i"),
        F.count("value").alias("_nn"),
        F.avg("value").alias("_mean"),
        F.stddev_samp("value").alias("_s"),
    )
    complete = F.col("_nn") == F.col("_i")
    t = t_quantile(F.lit(1.0 - (1.0 - CONFIDENCE) / 2.0), F.col("_i") - 1)
    half = t * F.col("_s") / F.sqrt(F.col("_i").cast(T.DoubleType()))
    return agg.select(
        *keys,
        "statistic",
        F.when(complete, F.col("_mean")).alias("value"),
        F.when(complete & (F.col("_i") > 1), half).alias("confidence_interval"),
    )


def single_sample_statistics(samples: DataFrame, keys: Sequence[str] = ("experiment_id",), value: str = "value") -> DataFrame:
    """The nine indicators over all samples of a group, without interval (one sample per iteration)."""
    wide = iteration_statistics(samples, keys, value)
    long = wide.unpivot([col(k) for k in keys], list(INDICATORS), "statistic", "value")
    return long.withColumn("confidence_interval", F.lit(None).cast(T.DoubleType()))


def iteration_compliance(
    tables: dict[str, DataFrame],
    kpis: dict[str, Sequence[str]],
    expected: int = EXPECTED_ITERATIONS,
) -> DataFrame:
    """Per experiment and KPI, the distinct iterations that recorded it, against ``expected``.

    Points are first reduced to one row per (experiment, iteration) holding a
    count per KPI, so the distinct count runs over a tiny table.
    """
    parts = []
    for name, df in tables.items():
        types = {f.name: f.dataType for f in df.schema.fields}
        per_it = (
            with_experiment_id(df)
            .filter(F.col("iteration").isNotNull())
            .groupBy("experiment_id", "iteration")
            .agg(*[F.count(as_double(k, types[k])).alias(k) for k in kpis[name]])
        )
        parts.append(
            per_it.unpivot(["experiment_id", "iteration"], [col(k).alias(k) for k in kpis[name]], "kpi", "n").filter("n > 0")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counts = out.groupBy("experiment_id", "kpi").agg(F.count_distinct("iteration").alias("iterations"))
    status = (
        F.when(F.col("iterations") == expected, "compliant")
        .when(F.col("iterations") < expected, "fewer")
        .otherwise("more")
    )
    return counts.withColumn("status", status)


def box_plot_statistics(samples: DataFrame, keys: Sequence[str] = ("experiment_id",), iteration: str = "iteration", value: str = "value") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group and iteration.

    Groups with fewer than two iterations give no rows.  Iterations are
    grouped by their actual values.
    """
    gk = [*keys, iteration]
    enough = samples.groupBy(*keys).agg(F.count_distinct(iteration).alias("_its")).filter("_its >= 2").drop("_its")
    s = samples.join(enough, list(keys), "left_semi")
    quart = s.groupBy(*gk).agg(F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
    quart = quart.select(
        *gk,
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col(value)
    fig = s.join(quart, gk).groupBy(*gk, "q1", "median", "q3").agg(
        F.min(F.when(v >= lo, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi, v)).alias("upper_whisker"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"),
    )
    return fig.select(*gk, "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("outliers").cast(T.LongType()))


def unit_label(kpi, unit):
    """``kpi - (unit)``, or the KPI alone when it has no unit."""
    return F.when(unit.isNull(), kpi).otherwise(F.format_string("%s - (%s)", kpi, unit))


def changes_between_runs(means: DataFrame, series: Sequence[str], order: Sequence[str], run: str = "experiment_id") -> DataFrame:
    """Compares each run's ``value`` with that of the run before it in the same series.

    Adds ``previous_id``, ``previous_value`` and ``change``: ``higher`` or
    ``lower`` if the confidence intervals lie apart, else ``none``; null for a
    first run or without both intervals.
    """
    w = Window.partitionBy(*series).orderBy(*order)
    before = means.withColumn("previous_id", F.lag(run).over(w)).withColumn("previous_value", F.lag("value").over(w))
    before = before.withColumn("_half", F.lag("confidence_interval").over(w))
    low, high = F.col("value") - F.col("confidence_interval"), F.col("value") + F.col("confidence_interval")
    change = (
        F.when(F.col("confidence_interval").isNull() | F.col("_half").isNull() | F.col("previous_id").isNull(), F.lit(None))
        .when(low > F.col("previous_value") + F.col("_half"), "higher")
        .when(high < F.col("previous_value") - F.col("_half"), "lower")
        .otherwise("none")
    )
    return before.withColumn("change", change).drop("_half")


def welch_test(
    iteration_stats: DataFrame, a: str, b: str, key: str = "experiment_id", by: Sequence[str] = ("kpi",), statistic: str = "mean"
) -> DataFrame:
    """Welch's t-test of an indicator's per-iteration values between experiments ``a`` and ``b``.

    Each iteration weighs equally, as in the test-case figures.  Rows
    ``(*by, mean_a, mean_b, iterations_a, iterations_b, t, df, p_value)``;
    t, df and p are null when either side has fewer than two iterations or
    both sides have no spread.
    """
    v = F.col(statistic)
    per = (
        iteration_stats.filter(F.col(key).isin(a, b) & v.isNotNull())
        .groupBy(*by, key)
        .agg(F.avg(v).alias("m"), F.var_samp(v).alias("s2"), F.count(v).alias("n"))
    )
    side_a = per.filter(F.col(key) == a).select(*by, F.col("m").alias("mean_a"), F.col("s2").alias("_va"), F.col("n").alias("iterations_a"))
    side_b = per.filter(F.col(key) == b).select(*by, F.col("m").alias("mean_b"), F.col("s2").alias("_vb"), F.col("n").alias("iterations_b"))
    both = side_a.join(side_b, list(by))
    qa = F.col("_va") / F.col("iterations_a")
    qb = F.col("_vb") / F.col("iterations_b")
    se2 = qa + qb
    ok = (F.col("iterations_a") >= 2) & (F.col("iterations_b") >= 2) & (se2 > 0)
    t = F.when(ok, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se2))
    dof = F.when(
        ok, se2 * se2 / (qa * qa / (F.col("iterations_a") - 1) + qb * qb / (F.col("iterations_b") - 1))
    )
    out = both.select(*by, "mean_a", "mean_b", "iterations_a", "iterations_b", t.alias("t"), dof.alias("df"))
    return out.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))
