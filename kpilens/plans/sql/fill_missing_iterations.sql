-- Every KPI point with its recorded iteration, else the latest planned one that covers its time.
WITH points AS (
  SELECT 'throughput_measures' AS measurement, coalesce(ExecutionId, ExperimentId) AS experiment_id, iteration, time FROM throughput_measures
  UNION ALL SELECT 'adb_resource_agent' AS measurement, coalesce(ExecutionId, ExperimentId) AS experiment_id, iteration, time FROM adb_resource_agent
  UNION ALL SELECT 'adb_ping_agent' AS measurement, coalesce(ExecutionId, ExperimentId) AS experiment_id, iteration, time FROM adb_ping_agent
), planned AS (
  SELECT m.experiment_id, m.time, p.iteration
  FROM (SELECT DISTINCT experiment_id, time FROM points WHERE iteration IS NULL) m
  JOIN iteration_plan p ON p.ExecutionId = m.experiment_id AND p.planned_start <= m.time AND m.time < p.planned_end
  QUALIFY row_number() OVER (PARTITION BY m.experiment_id, m.time ORDER BY p.planned_start DESC, p.iteration DESC) = 1
)
SELECT measurement, a.experiment_id, a.time, coalesce(a.iteration, b.iteration) AS iteration,
  a.iteration IS NULL AND b.iteration IS NOT NULL AS filled
FROM points a LEFT JOIN planned b ON a.experiment_id = b.experiment_id AND a.time = b.time
