-- Each experiment's frame as one series per KPI.
WITH frame AS (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, make_timestamp((time - (time % 1000000000)) // 1000) AS time,
    avg(CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END) AS dl_avg_thput_kbps,
    avg(CASE WHEN isnan(dl_statdtx_ratio) THEN NULL ELSE dl_statdtx_ratio END) AS dl_statdtx_ratio,
    avg(CASE WHEN isnan(dl_pdcch_ratio) THEN NULL ELSE dl_pdcch_ratio END) AS dl_pdcch_ratio,
    avg(CASE WHEN isnan(dl_ack_count) THEN NULL ELSE dl_ack_count END) AS dl_ack_count,
    avg(CASE WHEN isnan(dl_ack_ratio) THEN NULL ELSE dl_ack_ratio END) AS dl_ack_ratio,
    avg(CASE WHEN isnan(dl_byte_count) THEN NULL ELSE dl_byte_count END) AS dl_byte_count,
    avg(CASE WHEN isnan(ul_avg_thput_kbps) THEN NULL ELSE ul_avg_thput_kbps END) AS ul_avg_thput_kbps
  FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL
),
long AS (
  SELECT experiment_id, time, 'dl_avg_thput_kbps' AS field, CAST(dl_avg_thput_kbps AS DOUBLE) AS value FROM frame
  UNION ALL
  SELECT experiment_id, time, 'dl_statdtx_ratio' AS field, CAST(dl_statdtx_ratio AS DOUBLE) AS value FROM frame
  UNION ALL
  SELECT experiment_id, time, 'dl_pdcch_ratio' AS field, CAST(dl_pdcch_ratio AS DOUBLE) AS value FROM frame
  UNION ALL
  SELECT experiment_id, time, 'dl_ack_count' AS field, CAST(dl_ack_count AS DOUBLE) AS value FROM frame
  UNION ALL
  SELECT experiment_id, time, 'dl_ack_ratio' AS field, CAST(dl_ack_ratio AS DOUBLE) AS value FROM frame
  UNION ALL
  SELECT experiment_id, time, 'dl_byte_count' AS field, CAST(dl_byte_count AS DOUBLE) AS value FROM frame
  UNION ALL
  SELECT experiment_id, time, 'ul_avg_thput_kbps' AS field, CAST(ul_avg_thput_kbps AS DOUBLE) AS value FROM frame
)
SELECT experiment_id, kpi, time, value FROM (SELECT * RENAME (field AS kpi) FROM long) WHERE value IS NOT NULL
