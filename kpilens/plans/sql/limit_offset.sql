-- Positions 11 to 110 of experiment 52's points per measurement, in time order.
SELECT measurement, position, time FROM (
  SELECT 'throughput_measures' AS measurement, row_number() OVER (ORDER BY time) AS position, time FROM throughput_measures WHERE ExecutionId = '52' OR ExperimentId = '52'
  UNION ALL
  SELECT 'adb_resource_agent' AS measurement, row_number() OVER (ORDER BY time) AS position, time FROM adb_resource_agent WHERE ExecutionId = '52' OR ExperimentId = '52'
  UNION ALL
  SELECT 'adb_ping_agent' AS measurement, row_number() OVER (ORDER BY time) AS position, time FROM adb_ping_agent WHERE ExecutionId = '52' OR ExperimentId = '52'
) WHERE position BETWEEN 11 AND 110
