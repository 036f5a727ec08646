-- Visible measurements per experiment (either id tag matches), with point counts.
SELECT experiment_id, measurement, count(*) AS points
FROM (
  SELECT 'throughput_measures' AS measurement, time, unnest(list_distinct(list_filter([ExecutionId, ExperimentId], lambda x: x IS NOT NULL))) AS experiment_id FROM throughput_measures
  UNION ALL
  SELECT 'adb_resource_agent' AS measurement, time, unnest(list_distinct(list_filter([ExecutionId, ExperimentId], lambda x: x IS NOT NULL))) AS experiment_id FROM adb_resource_agent
  UNION ALL
  SELECT 'adb_ping_agent' AS measurement, time, unnest(list_distinct(list_filter([ExecutionId, ExperimentId], lambda x: x IS NOT NULL))) AS experiment_id FROM adb_ping_agent
) GROUP BY experiment_id, measurement
