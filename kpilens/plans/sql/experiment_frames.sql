-- Every experiment's merged one-second frame without MAD outlier buckets.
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
meds AS (
  SELECT experiment_id,
    median(dl_avg_thput_kbps) AS md0,
    median(dl_statdtx_ratio) AS md1,
    median(dl_pdcch_ratio) AS md2,
    median(dl_ack_count) AS md3,
    median(dl_ack_ratio) AS md4,
    median(dl_byte_count) AS md5,
    median(ul_avg_thput_kbps) AS md6,
    median(available_ram_mb) AS md7,
    median(used_cpu_pct) AS md8,
    median(SNR) AS md9,
    median(RSSI) AS md10,
    median(total_ram) AS md11,
    median(delay_ms) AS md12,
    median(Success) AS md13
  FROM merged GROUP BY experiment_id
),
mads AS (
  SELECT experiment_id,
    median(abs(dl_avg_thput_kbps - md0)) AS mad0,
    median(abs(dl_statdtx_ratio - md1)) AS mad1,
    median(abs(dl_pdcch_ratio - md2)) AS mad2,
    median(abs(dl_ack_count - md3)) AS mad3,
    median(abs(dl_ack_ratio - md4)) AS mad4,
    median(abs(dl_byte_count - md5)) AS mad5,
    median(abs(ul_avg_thput_kbps - md6)) AS mad6,
    median(abs(available_ram_mb - md7)) AS mad7,
    median(abs(used_cpu_pct - md8)) AS mad8,
    median(abs(SNR - md9)) AS mad9,
    median(abs(RSSI - md10)) AS mad10,
    median(abs(total_ram - md11)) AS mad11,
    median(abs(delay_ms - md12)) AS mad12,
    median(abs(Success - md13)) AS mad13
  FROM merged JOIN meds USING (experiment_id) GROUP BY experiment_id
)
SELECT m.* FROM merged m JOIN meds USING (experiment_id) JOIN mads USING (experiment_id)
WHERE NOT (coalesce(CASE WHEN mad0 = 0 THEN dl_avg_thput_kbps <> md0 ELSE 0.6745 * abs(dl_avg_thput_kbps - md0) / mad0 > 3.5 END, false)
    OR coalesce(CASE WHEN mad1 = 0 THEN dl_statdtx_ratio <> md1 ELSE 0.6745 * abs(dl_statdtx_ratio - md1) / mad1 > 3.5 END, false)
    OR coalesce(CASE WHEN mad2 = 0 THEN dl_pdcch_ratio <> md2 ELSE 0.6745 * abs(dl_pdcch_ratio - md2) / mad2 > 3.5 END, false)
    OR coalesce(CASE WHEN mad3 = 0 THEN dl_ack_count <> md3 ELSE 0.6745 * abs(dl_ack_count - md3) / mad3 > 3.5 END, false)
    OR coalesce(CASE WHEN mad4 = 0 THEN dl_ack_ratio <> md4 ELSE 0.6745 * abs(dl_ack_ratio - md4) / mad4 > 3.5 END, false)
    OR coalesce(CASE WHEN mad5 = 0 THEN dl_byte_count <> md5 ELSE 0.6745 * abs(dl_byte_count - md5) / mad5 > 3.5 END, false)
    OR coalesce(CASE WHEN mad6 = 0 THEN ul_avg_thput_kbps <> md6 ELSE 0.6745 * abs(ul_avg_thput_kbps - md6) / mad6 > 3.5 END, false)
    OR coalesce(CASE WHEN mad7 = 0 THEN available_ram_mb <> md7 ELSE 0.6745 * abs(available_ram_mb - md7) / mad7 > 3.5 END, false)
    OR coalesce(CASE WHEN mad8 = 0 THEN used_cpu_pct <> md8 ELSE 0.6745 * abs(used_cpu_pct - md8) / mad8 > 3.5 END, false)
    OR coalesce(CASE WHEN mad9 = 0 THEN SNR <> md9 ELSE 0.6745 * abs(SNR - md9) / mad9 > 3.5 END, false)
    OR coalesce(CASE WHEN mad10 = 0 THEN RSSI <> md10 ELSE 0.6745 * abs(RSSI - md10) / mad10 > 3.5 END, false)
    OR coalesce(CASE WHEN mad11 = 0 THEN total_ram <> md11 ELSE 0.6745 * abs(total_ram - md11) / mad11 > 3.5 END, false)
    OR coalesce(CASE WHEN mad12 = 0 THEN delay_ms <> md12 ELSE 0.6745 * abs(delay_ms - md12) / mad12 > 3.5 END, false)
    OR coalesce(CASE WHEN mad13 = 0 THEN Success <> md13 ELSE 0.6745 * abs(Success - md13) / mad13 > 3.5 END, false))
