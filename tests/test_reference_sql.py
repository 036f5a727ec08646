"""Every job with reference SQL returns the same rows as that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from kpilens.plans import (
    catalog_jobs,
    correlation_jobs,
    diagnosis_jobs,
    export_jobs,
    frames,
    iteration_jobs,
    metadata_jobs,
    point_jobs,
    series_jobs,
    statistics_jobs,
)
from kpilens.plans.reference_sql import reference_sql
from kpilens.streaming import jobs as stream_jobs

from .compare import assert_same_rows, duckdb_result

JOBS = {
    "scan_measurements": catalog_jobs.scan_measurements,
    "list_datasources": catalog_jobs.list_datasources,
    "list_experiments": catalog_jobs.list_experiments,
    "experiments_for_measurement": catalog_jobs.experiments_for_measurement,
    "measurements_for_experiment": catalog_jobs.measurements_for_experiment,
    "refresh_experiment_catalog": catalog_jobs.refresh_experiment_catalog,
    "discover_kpis": catalog_jobs.discover_kpis,
    "json_export": export_jobs.json_export,
    "csv_export": export_jobs.csv_export,
    "ingest_measurement_exports": export_jobs.ingest_measurement_exports,
    "bucket_mean": series_jobs.bucket_mean,
    "rebase_time": series_jobs.rebase_time,
    "kpi_series": series_jobs.kpi_series,
    "synchronize_filter": series_jobs.synchronize_filter,
    "align_experiments": series_jobs.align_experiments,
    "limit_offset": series_jobs.limit_offset,
    "tail_split": series_jobs.tail_split,
    "union_experiments": series_jobs.union_experiments,
    "flag_outliers_zscore": series_jobs.flag_outliers_zscore,
    "flag_outliers_mad": series_jobs.flag_outliers_mad,
    "remove_outliers": series_jobs.remove_outliers,
    "outlier_summary": series_jobs.outlier_summary,
    "experiment_health_summary": series_jobs.experiment_health_summary,
    "iteration_statistics": statistics_jobs.iteration_statistics,
    "single_sample_statistics": statistics_jobs.single_sample_statistics,
    "box_plot_statistics": statistics_jobs.box_plot_statistics,
    "iteration_compliance": statistics_jobs.iteration_compliance,
    "fill_missing_iterations": iteration_jobs.fill_missing_iterations,
    "iteration_timeline": iteration_jobs.iteration_timeline,
    "syslog_errors_per_iteration": iteration_jobs.syslog_errors_per_iteration,
    "ping_loss_and_jitter": iteration_jobs.ping_loss_and_jitter,
    "ping_outages": diagnosis_jobs.ping_outages,
    "filter_experiment": point_jobs.filter_experiment,
    "filter_experiment_regex": point_jobs.filter_experiment_regex,
    "select_fields": point_jobs.select_fields,
    "filter_clause": point_jobs.filter_clause,
    "scope_experiments": point_jobs.scope_experiments,
    "numeric_features": point_jobs.numeric_features,
    "drop_constant_columns": point_jobs.drop_constant_columns,
    "drop_incomplete_rows": point_jobs.drop_incomplete_rows,
    "zero_fill": point_jobs.zero_fill,
    "standardize": point_jobs.standardize,
    "correlate_pearson": correlation_jobs.correlate_pearson,
    "correlate_spearman": correlation_jobs.correlate_spearman,
    "correlate_experiments": correlation_jobs.correlate_experiments,
    "prune_correlations": correlation_jobs.prune_correlations,
    "field_correlation_report": correlation_jobs.field_correlation_report,
    "experiment_frames": frames.experiment_frames,
    "merge_execution_metadata": metadata_jobs.merge_execution_metadata,
    "stream_bucket_means": stream_jobs.stream_bucket_means,
    "stream_syslog_severity_counts": stream_jobs.stream_syslog_severity_counts,
    "stream_execution_progress": stream_jobs.stream_execution_progress,
}

SQL = reference_sql()
CHECKED = sorted(n for n in SQL if n in JOBS)


def test_every_sql_has_a_job():
    missing = [n for n in SQL if n not in JOBS and n != "read_measurement_csv"]
    assert not missing


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, dataset):
    import os

    from .conftest import data_dir

    root = os.path.join(data_dir(), dataset)
    got = JOBS[name](spark, root).toPandas()
    want = duckdb_result(root, SQL[name])
    assert set(got.columns) == set(want.columns), (list(got.columns), list(want.columns))
    assert_same_rows(got, want, list(got.columns))
