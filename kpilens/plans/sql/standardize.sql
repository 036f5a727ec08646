-- Throughput fields standardised per experiment (population deviation).
WITH pts AS (SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, * FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL),
mom AS (
  SELECT experiment_id,
    avg(CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END) AS m0, stddev_pop(CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END) AS s0,
    avg(CASE WHEN isnan(dl_statdtx_ratio) THEN NULL ELSE dl_statdtx_ratio END) AS m1, stddev_pop(CASE WHEN isnan(dl_statdtx_ratio) THEN NULL ELSE dl_statdtx_ratio END) AS s1,
    avg(CASE WHEN isnan(dl_pdcch_ratio) THEN NULL ELSE dl_pdcch_ratio END) AS m2, stddev_pop(CASE WHEN isnan(dl_pdcch_ratio) THEN NULL ELSE dl_pdcch_ratio END) AS s2,
    avg(CASE WHEN isnan(dl_ack_count) THEN NULL ELSE dl_ack_count END) AS m3, stddev_pop(CASE WHEN isnan(dl_ack_count) THEN NULL ELSE dl_ack_count END) AS s3,
    avg(CASE WHEN isnan(dl_ack_ratio) THEN NULL ELSE dl_ack_ratio END) AS m4, stddev_pop(CASE WHEN isnan(dl_ack_ratio) THEN NULL ELSE dl_ack_ratio END) AS s4,
    avg(CASE WHEN isnan(dl_byte_count) THEN NULL ELSE dl_byte_count END) AS m5, stddev_pop(CASE WHEN isnan(dl_byte_count) THEN NULL ELSE dl_byte_count END) AS s5,
    avg(CASE WHEN isnan(ul_avg_thput_kbps) THEN NULL ELSE ul_avg_thput_kbps END) AS m6, stddev_pop(CASE WHEN isnan(ul_avg_thput_kbps) THEN NULL ELSE ul_avg_thput_kbps END) AS s6
  FROM pts GROUP BY experiment_id
)
SELECT experiment_id, time,
  CASE WHEN s0 > 0 THEN (CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END - m0) / s0 END AS dl_avg_thput_kbps,
  CASE WHEN s1 > 0 THEN (CASE WHEN isnan(dl_statdtx_ratio) THEN NULL ELSE dl_statdtx_ratio END - m1) / s1 END AS dl_statdtx_ratio,
  CASE WHEN s2 > 0 THEN (CASE WHEN isnan(dl_pdcch_ratio) THEN NULL ELSE dl_pdcch_ratio END - m2) / s2 END AS dl_pdcch_ratio,
  CASE WHEN s3 > 0 THEN (CASE WHEN isnan(dl_ack_count) THEN NULL ELSE dl_ack_count END - m3) / s3 END AS dl_ack_count,
  CASE WHEN s4 > 0 THEN (CASE WHEN isnan(dl_ack_ratio) THEN NULL ELSE dl_ack_ratio END - m4) / s4 END AS dl_ack_ratio,
  CASE WHEN s5 > 0 THEN (CASE WHEN isnan(dl_byte_count) THEN NULL ELSE dl_byte_count END - m5) / s5 END AS dl_byte_count,
  CASE WHEN s6 > 0 THEN (CASE WHEN isnan(ul_avg_thput_kbps) THEN NULL ELSE ul_avg_thput_kbps END - m6) / s6 END AS ul_avg_thput_kbps
FROM pts JOIN mom USING (experiment_id)
