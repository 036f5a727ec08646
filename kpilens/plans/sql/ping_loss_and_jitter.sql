-- Share of failed pings, and mean absolute difference of neighbouring delays of one host.
WITH pings AS (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, iteration, host, time, Success,
    CASE WHEN isnan(delay_ms) THEN NULL ELSE delay_ms END AS delay
  FROM adb_ping_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND iteration IS NOT NULL
), loss AS (
  SELECT experiment_id, iteration, count(Success) AS pings, avg(CASE WHEN Success THEN 0.0 WHEN NOT Success THEN 1.0 END) AS loss_ratio
  FROM pings GROUP BY ALL
), series AS (
  SELECT experiment_id, iteration, host, time, avg(delay) AS delay FROM pings WHERE delay IS NOT NULL GROUP BY ALL
), steps AS (
  SELECT experiment_id, iteration, abs(delay - lag(delay) OVER (PARTITION BY experiment_id, iteration, host ORDER BY time)) AS step FROM series
), jitter AS (
  SELECT experiment_id, iteration, avg(step) AS jitter_ms FROM steps GROUP BY ALL
)
SELECT experiment_id, iteration, pings, loss_ratio, jitter_ms FROM loss LEFT JOIN jitter USING (experiment_id, iteration)
