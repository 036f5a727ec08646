"""Statistics jobs over the measurement tables: per-iteration and test-case figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpilens.operators import statistics as st
from kpilens.operators.timeseries import match_experiment
from kpilens.plans.frames import reusable
from kpilens.plans.metadata_jobs import current_executions
from kpilens.session import output_dir
from kpilens.sources.tables import FIELDS, KPI_CATALOG, KPI_TABLES, TARGET, THROUGHPUT, read_table

DEFAULT_KPI = TARGET


def kpi_samples(spark: SparkSession, root: str, kpi: str = DEFAULT_KPI, table: str = THROUGHPUT) -> DataFrame:
    """Long samples of one KPI: per experiment, iteration and one-second bucket, its mean."""
    wide = st.iteration_samples(read_table(spark, root, table), [kpi])
    return st.long_samples(wide, [kpi]).drop("kpi")


def iteration_statistics(spark: SparkSession, root: str, kpi: str = DEFAULT_KPI) -> DataFrame:
    """Nine indicators of a KPI per experiment and iteration."""
    return st.iteration_statistics(kpi_samples(spark, root, kpi))


def approx_iteration_statistics(spark: SparkSession, root: str, kpi: str = DEFAULT_KPI) -> DataFrame:
    """Per-iteration indicators with sketched percentiles, for very large iterations."""
    return st.approx_iteration_statistics(kpi_samples(spark, root, kpi))


def test_case_statistics(spark: SparkSession, root: str, kpi: str = DEFAULT_KPI) -> DataFrame:
    """Indicators averaged over iterations with 95% Student-t half-widths, per experiment."""
    return st.test_case_statistics(iteration_statistics(spark, root, kpi))


def single_sample_statistics(spark: SparkSession, root: str, kpi: str = DEFAULT_KPI) -> DataFrame:
    """Indicators over all samples of each experiment, for one-sample-per-iteration tests."""
    return st.single_sample_statistics(kpi_samples(spark, root, kpi))


def box_plot_statistics(spark: SparkSession, root: str, kpi: str = DEFAULT_KPI) -> DataFrame:
    """Box-plot figures of a KPI per experiment and iteration."""
    return st.box_plot_statistics(reusable(kpi_samples(spark, root, kpi)))


COMPLIANCE_KPIS = {
    "throughput_measures": FIELDS["throughput_measures"],
    "adb_resource_agent": ("available_ram_mb", "SNR", "RSSI"),
    "adb_ping_agent": ("delay_ms",),
}


def iteration_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Iterations recording each KPI per experiment, against the 25 a test case expects."""
    tables = {t: read_table(spark, root, t) for t in COMPLIANCE_KPIS}
    return st.iteration_compliance(tables, COMPLIANCE_KPIS)


def catalog_kpis(spark: SparkSession, root: str) -> list[tuple[str, str, str | None]]:
    """(measurement, kpi, unit) of catalog rows that name a column of a KPI table.

    The catalog is a fixed list of a few dozen KPI definitions; it decides
    which columns the report plan reads, so it is read on the driver.
    """
    rows = read_table(spark, root, KPI_CATALOG).select("kpi", "measurement", "unit").collect()
    columns = {t: set(read_table(spark, root, t).columns) for t in KPI_TABLES}
    return [(r.measurement, r.kpi, r.unit) for r in rows if r.measurement in columns and r.kpi in columns[r.measurement]]


HOST_COLUMNS = {"throughput_measures": "host", "adb_resource_agent": "hostname", "adb_ping_agent": "host"}


def build_kpi_report(spark: SparkSession, root: str, by_host: bool = False) -> DataFrame:
    """Test-case statistics for every catalogued KPI, labelled with its unit; ``by_host`` apart for each agent host."""
    listed = catalog_kpis(spark, root)
    by = ["host"] if by_host else []
    parts = []
    for table in KPI_TABLES:
        kpis = [k for m, k, _ in listed if m == table]
        if not kpis:
            continue
        points = read_table(spark, root, table)
        if by_host:
            points = points.withColumn("host", F.col(HOST_COLUMNS[table]))
        wide = st.iteration_samples(points, kpis, by=by)
        parts.append(st.long_samples(wide, kpis, ("experiment_id", "iteration", "time", *by)))
    samples = parts[0]
    for p in parts[1:]:
        samples = samples.unionByName(p)
    per_it = st.iteration_statistics(samples, ("experiment_id", *by, "kpi", "iteration"))
    report = st.test_case_statistics(per_it, ("experiment_id", *by, "kpi"))
    units = spark.createDataFrame([(k, u) for _, k, u in listed], "kpi string, unit string")
    labelled = report.join(F.broadcast(units), "kpi")  # one row per catalogued KPI
    label = st.unit_label(F.col("kpi"), F.col("unit")).alias("label")
    return labelled.select("experiment_id", label, *by, "statistic", "value", "confidence_interval")


def kpi_report_by_host(spark: SparkSession, root: str) -> DataFrame:
    """The KPI report split by agent host, since several agents record one execution."""
    return build_kpi_report(spark, root, by_host=True)


def report_requested_kpis(
    spark: SparkSession,
    root: str,
    experiments: Sequence[str] = ("520", "52"),
    measurements: Sequence[str] = ("adb_ping_agent", "adb_resource_agent"),
    kpis: Sequence[str] = ("delay_ms", "SNR", "dl_avg_thput_kbps"),
    units: Sequence[str] = ("ms",),
    iteration_col: str = "iteration",
    single_sample: bool = False,
) -> DataFrame:
    """Per-iteration and test-case statistics of the experiments, measurements and KPIs a user asks for.

    Units pair with KPIs by position.  KPIs that no requested measurement holds
    are skipped.  ``single_sample`` is for tests with one sample per iteration:
    the test-case level then describes all samples at once, without interval.
    """
    parts = []
    for table in measurements:
        points = read_table(spark, root, table).filter(match_experiment(list(experiments)))
        held = [k for k in dict.fromkeys(kpis) if k in points.columns]
        if held:
            parts.append(st.long_samples(st.iteration_samples(points, held, iteration_col), held))
    if not parts:
        raise ValueError("no requested measurement holds a requested KPI")
    samples = parts[0]
    for p in parts[1:]:
        samples = samples.unionByName(p)
    samples = samples.filter(F.col("experiment_id").isin(*experiments))
    keys = ["experiment_id", "kpi"]
    per_it = st.iteration_statistics(samples, (*keys, "iteration"))
    total = st.single_sample_statistics(samples, keys) if single_sample else st.test_case_statistics(per_it, keys)
    each = per_it.unpivot([*keys, "iteration"], list(st.INDICATORS), "statistic", "value").withColumn("level", F.lit("iteration"))
    both = each.unionByName(total.withColumn("level", F.lit("test_case")), allowMissingColumns=True)
    unit = F.lit(None).cast("string")
    for name, text in zip(kpis, units):
        unit = F.when(F.col("kpi") == name, F.lit(text)).otherwise(unit)
    label = st.unit_label(F.col("kpi"), unit).alias("label")
    return both.select("experiment_id", label, "level", "iteration", "statistic", "value", "confidence_interval")


def detect_kpi_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each KPI's test-case mean against the previous run of the same test case and network, to find regressions."""
    means = build_kpi_report(spark, root).filter("statistic = 'mean' and value is not null")
    runs = (
        current_executions(spark, root)
        .filter("test_case is not null and Network is not null")
        .select(F.col("ExecutionId").alias("experiment_id"), "test_case", F.col("Network").alias("network"), "first_time")
    )
    changes = st.changes_between_runs(means.join(runs, "experiment_id"), ["test_case", "network", "label"], ["first_time", "experiment_id"])
    return changes.select("experiment_id", "test_case", "network", "label", "value", "previous_id", "previous_value", "change")


def kpi_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the KPI report table and return it as written."""
    path = out or output_dir(spark, root, "kpi_report")
    build_kpi_report(spark, root).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def compare_experiments_kpi(spark: SparkSession, root: str, kpi: str = DEFAULT_KPI) -> DataFrame:
    """Rank experiments within each network by their test-case mean of a KPI (ties share a rank)."""
    means = test_case_statistics(spark, root, kpi).filter((F.col("statistic") == "mean") & F.col("value").isNotNull())
    nets = current_executions(spark, root).select(F.col("ExecutionId").alias("experiment_id"), F.col("Network").alias("network"))
    ranked = means.join(nets, "experiment_id", "left")
    w = Window.partitionBy("network").orderBy(F.col("value").desc())
    return ranked.select(
        "network", "experiment_id", "value", "confidence_interval", F.rank().over(w).cast("int").alias("rank")
    )


def compare_two_experiments(spark: SparkSession, root: str, a: str = "52", b: str = "520") -> DataFrame:
    """Welch's t-test per throughput KPI between two experiments' per-iteration means.

    Says whether a change in the test setup moved a KPI beyond the spread
    between iterations.
    """
    kpis = list(FIELDS[THROUGHPUT])
    points = read_table(spark, root, THROUGHPUT).filter(match_experiment([a, b]))
    samples = st.long_samples(st.iteration_samples(points, kpis), kpis)
    per_it = st.iteration_statistics(samples, ("experiment_id", "kpi", "iteration"))
    return st.welch_test(per_it, a, b).select(
        F.lit(a).alias("experiment_a"), F.lit(b).alias("experiment_b"), "kpi", "mean_a", "mean_b",
        "iterations_a", "iterations_b", "t", "df", "p_value",
    )
