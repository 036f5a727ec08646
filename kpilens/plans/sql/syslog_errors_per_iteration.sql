-- Errors and warnings of the system log per planned iteration, with the iteration's mean throughput.
WITH messages AS (
  SELECT row_number() OVER () AS n, ExecutionId AS experiment_id, time, lower(trim(severity)) IN ('emerg', 'alert', 'crit', 'err', 'error') AS error
  FROM syslog WHERE ExecutionId IS NOT NULL
    AND lower(trim(severity)) IN ('emerg', 'alert', 'crit', 'err', 'error', 'warning', 'warn')
), placed AS (
  SELECT m.experiment_id, p.iteration, m.error
  FROM messages m LEFT JOIN iteration_plan p ON p.ExecutionId = m.experiment_id AND p.planned_start <= m.time AND m.time < p.planned_end
  QUALIFY row_number() OVER (PARTITION BY m.n ORDER BY p.planned_start DESC, p.iteration DESC) = 1
), faults AS (
  SELECT experiment_id, iteration, count(*) FILTER (error) AS errors, count(*) FILTER (NOT error) AS warnings FROM placed GROUP BY ALL
), samples AS (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, iteration, time // 1000000000 AS second,
    avg(CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END) AS value
  FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  HAVING value IS NOT NULL
), means AS (
  SELECT experiment_id, iteration, avg(value) AS throughput_mean FROM samples GROUP BY ALL
)
SELECT experiment_id, iteration, coalesce(errors, 0) AS errors, coalesce(warnings, 0) AS warnings, throughput_mean
FROM faults FULL JOIN means USING (experiment_id, iteration)
