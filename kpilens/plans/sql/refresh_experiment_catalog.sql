-- Experiment catalog: points and time range per experiment id and measurement.
SELECT experiment_id, measurement, count(*) AS points, min(time) AS first_time, max(time) AS last_time
FROM (
  SELECT 'throughput_measures' AS measurement, time, unnest(list_distinct(list_filter([ExecutionId, ExperimentId], lambda x: x IS NOT NULL))) AS experiment_id FROM throughput_measures
  UNION ALL
  SELECT 'adb_resource_agent' AS measurement, time, unnest(list_distinct(list_filter([ExecutionId, ExperimentId], lambda x: x IS NOT NULL))) AS experiment_id FROM adb_resource_agent
  UNION ALL
  SELECT 'adb_ping_agent' AS measurement, time, unnest(list_distinct(list_filter([ExecutionId, ExperimentId], lambda x: x IS NOT NULL))) AS experiment_id FROM adb_ping_agent
  UNION ALL
  SELECT 'syslog' AS measurement, time, unnest(list_filter([ExecutionId], lambda x: x IS NOT NULL)) AS experiment_id FROM syslog
) GROUP BY experiment_id, measurement
