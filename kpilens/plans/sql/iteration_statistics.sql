-- Nine indicators of downlink throughput per experiment and iteration, over one-second means.
WITH samples AS (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, iteration, make_timestamp((time - (time % 1000000000)) // 1000) AS time, avg(CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END) AS value
  FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  HAVING value IS NOT NULL
)
SELECT experiment_id, iteration,
    avg(value) AS mean, stddev_samp(value) AS stddev, quantile_cont(value, 0.5) AS median, min(value) AS min, max(value) AS max,
    quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.05) AS p5, quantile_cont(value, 0.95) AS p95
FROM samples GROUP BY experiment_id, iteration
