-- Points lying in one-second buckets shared by all three KPI measurements.
WITH shared AS (
  SELECT DISTINCT coalesce(ExecutionId, ExperimentId) AS experiment_id, make_timestamp((time - (time % 1000000000)) // 1000) AS time FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL
  INTERSECT SELECT DISTINCT coalesce(ExecutionId, ExperimentId) AS experiment_id, make_timestamp((time - (time % 1000000000)) // 1000) AS time FROM adb_resource_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL
  INTERSECT SELECT DISTINCT coalesce(ExecutionId, ExperimentId) AS experiment_id, make_timestamp((time - (time % 1000000000)) // 1000) AS time FROM adb_ping_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL
),
pts AS (
  SELECT 'throughput_measures' AS measurement, coalesce(ExecutionId, ExperimentId) AS experiment_id, make_timestamp((time - (time % 1000000000)) // 1000) AS time, time AS point_time FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL
  UNION ALL SELECT 'adb_resource_agent', coalesce(ExecutionId, ExperimentId), make_timestamp((time - (time % 1000000000)) // 1000), time FROM adb_resource_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL
  UNION ALL SELECT 'adb_ping_agent', coalesce(ExecutionId, ExperimentId), make_timestamp((time - (time % 1000000000)) // 1000), time FROM adb_ping_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL
)
SELECT p.measurement, p.experiment_id, p.time, p.point_time FROM pts p SEMI JOIN shared s USING (experiment_id, time)
