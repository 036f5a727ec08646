"""Plan checks: filters and projections reach the Parquet scan; no single-partition exchange."""

from __future__ import annotations

from kpilens.plans import frames, model_jobs, point_jobs, series_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_experiment_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(point_jobs.filter_experiment(spark, sf001))
    assert "PushedFilters: [Or(EqualTo(ExecutionId,52),EqualTo(ExperimentId,52))]" in plan


def test_requested_experiments_reach_the_scan(spark, sf001):
    plan = _plan(frames.throughput_frame(spark, sf001, ["52", "520"], checkpoint=False))
    assert "PushedFilters" in plan and "In(ExecutionId, [52,520])" in plan


def test_bucket_mean_reads_only_what_it_needs(spark, sf001):
    plan = _plan(frames.throughput_frame(spark, sf001, checkpoint=False))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "host" not in read and "cell_id" not in read and "datasource" not in read


def test_positions_and_splits_avoid_single_partition_windows(spark, sf001):
    for df in (series_jobs.tail_split(spark, sf001), model_jobs.training_split(spark, sf001)):
        plan = _plan(df)
        raw_windows = [line for line in plan.splitlines() if "SinglePartition" in line]
        assert not raw_windows, raw_windows


def test_reused_frames_scan_the_raw_points_once(spark, sf001):
    df = series_jobs.flag_outliers_mad(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    assert "throughput_measures.parquet" not in _plan(df)


def test_fields_are_counted_apart(spark, sf001):
    """Expanding rows to one per field would fill a task's memory with the values of all fields."""
    plan = _plan(point_jobs.drop_constant_columns(spark, sf001))
    assert "HashAggregate" in plan and "Expand" not in plan
