-- Experiments 52 and 520 paired on elapsed time, per throughput field.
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
rebased AS (
  SELECT *, epoch_us(time) - min(epoch_us(time)) OVER (PARTITION BY experiment_id) AS elapsed_us FROM frame
  WHERE experiment_id IN ('52', '520')
),
long AS (
  SELECT experiment_id, elapsed_us, 'dl_avg_thput_kbps' AS field, CAST(dl_avg_thput_kbps AS DOUBLE) AS value FROM rebased
  UNION ALL
  SELECT experiment_id, elapsed_us, 'dl_statdtx_ratio' AS field, CAST(dl_statdtx_ratio AS DOUBLE) AS value FROM rebased
  UNION ALL
  SELECT experiment_id, elapsed_us, 'dl_pdcch_ratio' AS field, CAST(dl_pdcch_ratio AS DOUBLE) AS value FROM rebased
  UNION ALL
  SELECT experiment_id, elapsed_us, 'dl_ack_count' AS field, CAST(dl_ack_count AS DOUBLE) AS value FROM rebased
  UNION ALL
  SELECT experiment_id, elapsed_us, 'dl_ack_ratio' AS field, CAST(dl_ack_ratio AS DOUBLE) AS value FROM rebased
  UNION ALL
  SELECT experiment_id, elapsed_us, 'dl_byte_count' AS field, CAST(dl_byte_count AS DOUBLE) AS value FROM rebased
  UNION ALL
  SELECT experiment_id, elapsed_us, 'ul_avg_thput_kbps' AS field, CAST(ul_avg_thput_kbps AS DOUBLE) AS value FROM rebased
)
SELECT a.elapsed_us, a.field, a.value AS value_a, b.value AS value_b
FROM long a JOIN long b ON a.elapsed_us = b.elapsed_us AND a.field = b.field
WHERE a.experiment_id = '52' AND b.experiment_id = '520'
