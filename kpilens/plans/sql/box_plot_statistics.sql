-- Box-plot figures of downlink throughput per experiment and iteration.
WITH samples AS (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, iteration, make_timestamp((time - (time % 1000000000)) // 1000) AS time, avg(CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END) AS value
  FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  HAVING value IS NOT NULL
),
enough AS (SELECT experiment_id FROM samples GROUP BY experiment_id HAVING count(DISTINCT iteration) >= 2),
s AS (SELECT * FROM samples SEMI JOIN enough USING (experiment_id)),
q AS (
  SELECT experiment_id, iteration, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM s GROUP BY experiment_id, iteration
)
SELECT experiment_id, iteration, q1, median, q3,
  min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM s JOIN q USING (experiment_id, iteration)
GROUP BY experiment_id, iteration, q1, median, q3
