-- How far each experiment has run: points, iterations, last iteration and time.
SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, count(*) AS points, count(DISTINCT iteration) AS iterations,
  max(iteration) AS last_iteration, max(time) AS last_time
FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL
