-- Span of every iteration's points beside its planned times.
WITH points AS (
  SELECT 'throughput_measures' AS measurement, coalesce(ExecutionId, ExperimentId) AS experiment_id, iteration, time FROM throughput_measures
  UNION ALL SELECT 'adb_resource_agent' AS measurement, coalesce(ExecutionId, ExperimentId) AS experiment_id, iteration, time FROM adb_resource_agent
  UNION ALL SELECT 'adb_ping_agent' AS measurement, coalesce(ExecutionId, ExperimentId) AS experiment_id, iteration, time FROM adb_ping_agent
), spans AS (
  SELECT experiment_id, iteration, count(*) AS points, min(time) AS start_time, max(time) AS end_time
  FROM points WHERE experiment_id IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
), plan AS (
  SELECT ExecutionId AS experiment_id, iteration, min(planned_start) AS planned_start, max(planned_end) AS planned_end
  FROM iteration_plan GROUP BY ALL
)
SELECT experiment_id, iteration, coalesce(points, 0) AS points, start_time, end_time, end_time - start_time AS duration_ns,
  planned_start, planned_end, planned_end - end_time AS missing_ns,
  CASE WHEN start_time IS NOT NULL THEN EXISTS (
    SELECT 1 FROM spans o WHERE o.experiment_id = a.experiment_id AND o.iteration <> a.iteration
      AND o.start_time <= a.end_time AND o.end_time >= a.start_time) END AS overlaps
FROM spans a FULL JOIN plan USING (experiment_id, iteration)
