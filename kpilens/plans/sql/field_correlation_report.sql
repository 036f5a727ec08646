-- Spearman matrix of the throughput and radio fields after removing MAD outlier buckets.
WITH stacked AS (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, make_timestamp((time - (time % 1000000000)) // 1000) AS time, CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END AS dl_avg_thput_kbps, CASE WHEN isnan(ul_avg_thput_kbps) THEN NULL ELSE ul_avg_thput_kbps END AS ul_avg_thput_kbps
  FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL
  UNION ALL BY NAME
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, make_timestamp((time - (time % 1000000000)) // 1000) AS time, CASE WHEN isnan(SNR) THEN NULL ELSE SNR END AS SNR, CASE WHEN isnan(RSSI) THEN NULL ELSE RSSI END AS RSSI
  FROM adb_resource_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL
),
merged AS (
  SELECT experiment_id, time, avg(dl_avg_thput_kbps) AS dl_avg_thput_kbps, avg(ul_avg_thput_kbps) AS ul_avg_thput_kbps, avg(SNR) AS SNR, avg(RSSI) AS RSSI
  FROM stacked GROUP BY ALL
),
meds AS (
  SELECT experiment_id,
    median(dl_avg_thput_kbps) AS md0,
    median(ul_avg_thput_kbps) AS md1,
    median(SNR) AS md2,
    median(RSSI) AS md3
  FROM merged GROUP BY experiment_id
),
mads AS (
  SELECT experiment_id,
    median(abs(dl_avg_thput_kbps - md0)) AS mad0,
    median(abs(ul_avg_thput_kbps - md1)) AS mad1,
    median(abs(SNR - md2)) AS mad2,
    median(abs(RSSI - md3)) AS mad3
  FROM merged JOIN meds USING (experiment_id) GROUP BY experiment_id
),
clean AS (
  SELECT m.* FROM merged m JOIN meds USING (experiment_id) JOIN mads USING (experiment_id)
  WHERE NOT (coalesce(CASE WHEN mad0 = 0 THEN dl_avg_thput_kbps <> md0 ELSE 0.6745 * abs(dl_avg_thput_kbps - md0) / mad0 > 3.5 END, false)
    OR coalesce(CASE WHEN mad1 = 0 THEN ul_avg_thput_kbps <> md1 ELSE 0.6745 * abs(ul_avg_thput_kbps - md1) / mad1 > 3.5 END, false)
    OR coalesce(CASE WHEN mad2 = 0 THEN SNR <> md2 ELSE 0.6745 * abs(SNR - md2) / mad2 > 3.5 END, false)
    OR coalesce(CASE WHEN mad3 = 0 THEN RSSI <> md3 ELSE 0.6745 * abs(RSSI - md3) / mad3 > 3.5 END, false))
),
long AS (
  SELECT experiment_id, time, 'dl_avg_thput_kbps' AS field, CAST(dl_avg_thput_kbps AS DOUBLE) AS value FROM clean
  UNION ALL
  SELECT experiment_id, time, 'ul_avg_thput_kbps' AS field, CAST(ul_avg_thput_kbps AS DOUBLE) AS value FROM clean
  UNION ALL
  SELECT experiment_id, time, 'SNR' AS field, CAST(SNR AS DOUBLE) AS value FROM clean
  UNION ALL
  SELECT experiment_id, time, 'RSSI' AS field, CAST(RSSI AS DOUBLE) AS value FROM clean
),
fields AS (SELECT * FROM (VALUES ('dl_avg_thput_kbps', 0), ('ul_avg_thput_kbps', 1), ('SNR', 2), ('RSSI', 3)) v(field, pos)),
pairs AS (
  SELECT a.experiment_id, a.field AS field_a, b.field AS field_b, a.value AS x, b.value AS y
  FROM long a JOIN long b ON a.experiment_id = b.experiment_id AND a.time = b.time
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
),
grid AS (
  SELECT e.experiment_id, fa.field AS field_a, fb.field AS field_b
  FROM (SELECT DISTINCT experiment_id FROM clean) e, fields fa, fields fb
),
ranked AS (
  SELECT experiment_id, field_a, field_b,
    rank() OVER (PARTITION BY experiment_id, field_a, field_b ORDER BY x) + (count(*) OVER (PARTITION BY experiment_id, field_a, field_b, x) - 1) / 2.0 AS rx,
    rank() OVER (PARTITION BY experiment_id, field_a, field_b ORDER BY y) + (count(*) OVER (PARTITION BY experiment_id, field_a, field_b, y) - 1) / 2.0 AS ry
  FROM pairs
),
corr AS (
  SELECT experiment_id, field_a, field_b,
    CASE WHEN count(*) >= 2 AND regr_sxx(ry, rx) > 0 AND regr_syy(ry, rx) > 0
         THEN regr_sxy(ry, rx) / sqrt(regr_sxx(ry, rx) * regr_syy(ry, rx)) END AS correlation
  FROM ranked GROUP BY ALL
)
SELECT g.experiment_id, g.field_a, g.field_b,
  CASE WHEN g.field_a = g.field_b AND c.correlation IS NOT NULL THEN 1.0 ELSE c.correlation END AS correlation
FROM grid g LEFT JOIN corr c USING (experiment_id, field_a, field_b)
