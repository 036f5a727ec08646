-- Each field of experiment 52 against the same field of 520, paired on elapsed time.
WITH stacked AS (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, make_timestamp((time - (time % 1000000000)) // 1000) AS time, CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END AS dl_avg_thput_kbps, CASE WHEN isnan(dl_statdtx_ratio) THEN NULL ELSE dl_statdtx_ratio END AS dl_statdtx_ratio, CASE WHEN isnan(dl_pdcch_ratio) THEN NULL ELSE dl_pdcch_ratio END AS dl_pdcch_ratio, CASE WHEN isnan(dl_ack_count) THEN NULL ELSE dl_ack_count END AS dl_ack_count, CASE WHEN isnan(dl_ack_ratio) THEN NULL ELSE dl_ack_ratio END AS dl_ack_ratio, CASE WHEN isnan(dl_byte_count) THEN NULL ELSE dl_byte_count END AS dl_byte_count, CASE WHEN isnan(ul_avg_thput_kbps) THEN NULL ELSE ul_avg_thput_kbps END AS ul_avg_thput_kbps
  FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL
  UNION ALL BY NAME
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, make_timestamp((time - (time % 1000000000)) // 1000) AS time, CAST(available_ram_mb AS DOUBLE) AS available_ram_mb, CASE WHEN isnan(used_cpu_pct) THEN NULL ELSE used_cpu_pct END AS used_cpu_pct, CASE WHEN isnan(SNR) THEN NULL ELSE SNR END AS SNR, CASE WHEN isnan(RSSI) THEN NULL ELSE RSSI END AS RSSI, CAST(total_ram AS DOUBLE) AS total_ram
  FROM adb_resource_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL
  UNION ALL BY NAME
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, make_timestamp((time - (time % 1000000000)) // 1000) AS time, CASE WHEN isnan(delay_ms) THEN NULL ELSE delay_ms END AS delay_ms, CAST(Success AS DOUBLE) AS Success
  FROM adb_ping_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL
),
merged AS (
  SELECT experiment_id, time, avg(dl_avg_thput_kbps) AS dl_avg_thput_kbps, avg(dl_statdtx_ratio) AS dl_statdtx_ratio, avg(dl_pdcch_ratio) AS dl_pdcch_ratio, avg(dl_ack_count) AS dl_ack_count, avg(dl_ack_ratio) AS dl_ack_ratio, avg(dl_byte_count) AS dl_byte_count, avg(ul_avg_thput_kbps) AS ul_avg_thput_kbps, avg(available_ram_mb) AS available_ram_mb, avg(used_cpu_pct) AS used_cpu_pct, avg(SNR) AS SNR, avg(RSSI) AS RSSI, avg(total_ram) AS total_ram, avg(delay_ms) AS delay_ms, avg(Success) AS Success
  FROM stacked GROUP BY ALL
),
rebased AS (
  SELECT *, epoch_us(time) - min(epoch_us(time)) OVER (PARTITION BY experiment_id) AS elapsed_us FROM merged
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
  UNION ALL
  SELECT experiment_id, elapsed_us, 'available_ram_mb' AS field, CAST(available_ram_mb AS DOUBLE) AS value FROM rebased
  UNION ALL
  SELECT experiment_id, elapsed_us, 'used_cpu_pct' AS field, CAST(used_cpu_pct AS DOUBLE) AS value FROM rebased
  UNION ALL
  SELECT experiment_id, elapsed_us, 'SNR' AS field, CAST(SNR AS DOUBLE) AS value FROM rebased
  UNION ALL
  SELECT experiment_id, elapsed_us, 'RSSI' AS field, CAST(RSSI AS DOUBLE) AS value FROM rebased
  UNION ALL
  SELECT experiment_id, elapsed_us, 'total_ram' AS field, CAST(total_ram AS DOUBLE) AS value FROM rebased
  UNION ALL
  SELECT experiment_id, elapsed_us, 'delay_ms' AS field, CAST(delay_ms AS DOUBLE) AS value FROM rebased
  UNION ALL
  SELECT experiment_id, elapsed_us, 'Success' AS field, CAST(Success AS DOUBLE) AS value FROM rebased
),
fields AS (SELECT * FROM (VALUES ('dl_avg_thput_kbps'), ('dl_statdtx_ratio'), ('dl_pdcch_ratio'), ('dl_ack_count'), ('dl_ack_ratio'), ('dl_byte_count'), ('ul_avg_thput_kbps'), ('available_ram_mb'), ('used_cpu_pct'), ('SNR'), ('RSSI'), ('total_ram'), ('delay_ms'), ('Success')) v(field)),
pairs AS (
  SELECT a.field, a.value AS x, b.value AS y FROM long a JOIN long b USING (elapsed_us, field)
  WHERE a.experiment_id = '52' AND b.experiment_id = '520' AND a.value IS NOT NULL AND b.value IS NOT NULL
),
corr AS (
  SELECT field, CASE WHEN count(*) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
                     THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS correlation
  FROM pairs GROUP BY field
)
SELECT f.field, c.correlation FROM fields f LEFT JOIN corr c USING (field)
