-- Buckets where a throughput field's robust (MAD) score exceeds 3.5.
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
meds AS (
  SELECT experiment_id,
    median(dl_avg_thput_kbps) AS md0,
    median(dl_statdtx_ratio) AS md1,
    median(dl_pdcch_ratio) AS md2,
    median(dl_ack_count) AS md3,
    median(dl_ack_ratio) AS md4,
    median(dl_byte_count) AS md5,
    median(ul_avg_thput_kbps) AS md6
  FROM frame GROUP BY experiment_id
),
mads AS (
  SELECT experiment_id,
    median(abs(dl_avg_thput_kbps - md0)) AS mad0,
    median(abs(dl_statdtx_ratio - md1)) AS mad1,
    median(abs(dl_pdcch_ratio - md2)) AS mad2,
    median(abs(dl_ack_count - md3)) AS mad3,
    median(abs(dl_ack_ratio - md4)) AS mad4,
    median(abs(dl_byte_count - md5)) AS mad5,
    median(abs(ul_avg_thput_kbps - md6)) AS mad6
  FROM frame JOIN meds USING (experiment_id) GROUP BY experiment_id
),
mflag AS (
  SELECT f.*, (coalesce(CASE WHEN mad0 = 0 THEN dl_avg_thput_kbps <> md0 ELSE 0.6745 * abs(dl_avg_thput_kbps - md0) / mad0 > 3.5 END, false)
    OR coalesce(CASE WHEN mad1 = 0 THEN dl_statdtx_ratio <> md1 ELSE 0.6745 * abs(dl_statdtx_ratio - md1) / mad1 > 3.5 END, false)
    OR coalesce(CASE WHEN mad2 = 0 THEN dl_pdcch_ratio <> md2 ELSE 0.6745 * abs(dl_pdcch_ratio - md2) / mad2 > 3.5 END, false)
    OR coalesce(CASE WHEN mad3 = 0 THEN dl_ack_count <> md3 ELSE 0.6745 * abs(dl_ack_count - md3) / mad3 > 3.5 END, false)
    OR coalesce(CASE WHEN mad4 = 0 THEN dl_ack_ratio <> md4 ELSE 0.6745 * abs(dl_ack_ratio - md4) / mad4 > 3.5 END, false)
    OR coalesce(CASE WHEN mad5 = 0 THEN dl_byte_count <> md5 ELSE 0.6745 * abs(dl_byte_count - md5) / mad5 > 3.5 END, false)
    OR coalesce(CASE WHEN mad6 = 0 THEN ul_avg_thput_kbps <> md6 ELSE 0.6745 * abs(ul_avg_thput_kbps - md6) / mad6 > 3.5 END, false)) AS outliers
  FROM frame f JOIN meds USING (experiment_id) JOIN mads USING (experiment_id)
)
SELECT experiment_id, time, outliers FROM mflag
