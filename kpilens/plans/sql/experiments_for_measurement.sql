-- Distinct experiment ids per measurement.
SELECT DISTINCT measurement, experiment_id FROM (
  SELECT 'throughput_measures' AS measurement, ExecutionId AS experiment_id FROM throughput_measures
  UNION ALL SELECT 'throughput_measures', ExperimentId FROM throughput_measures
  UNION ALL SELECT 'adb_resource_agent', ExecutionId FROM adb_resource_agent
  UNION ALL SELECT 'adb_resource_agent', ExperimentId FROM adb_resource_agent
  UNION ALL SELECT 'adb_ping_agent', ExecutionId FROM adb_ping_agent
  UNION ALL SELECT 'adb_ping_agent', ExperimentId FROM adb_ping_agent
  UNION ALL SELECT 'syslog', ExecutionId FROM syslog
) WHERE experiment_id IS NOT NULL
