-- Valid throughput points in the clean layout.
SELECT make_timestamp((time - (time % 1000)) // 1000) AS time, time AS time_ns, datasource, ExecutionId, ExperimentId, iteration, host, cell_id,
  CASE WHEN isnan(dl_avg_thput_kbps) OR isinf(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END AS dl_avg_thput_kbps,
  CASE WHEN isnan(dl_statdtx_ratio) OR isinf(dl_statdtx_ratio) THEN NULL ELSE dl_statdtx_ratio END AS dl_statdtx_ratio,
  CASE WHEN isnan(dl_pdcch_ratio) OR isinf(dl_pdcch_ratio) THEN NULL ELSE dl_pdcch_ratio END AS dl_pdcch_ratio,
  CASE WHEN isnan(dl_ack_count) OR isinf(dl_ack_count) THEN NULL ELSE dl_ack_count END AS dl_ack_count,
  CASE WHEN isnan(dl_ack_ratio) OR isinf(dl_ack_ratio) THEN NULL ELSE dl_ack_ratio END AS dl_ack_ratio,
  CASE WHEN isnan(dl_byte_count) OR isinf(dl_byte_count) THEN NULL ELSE dl_byte_count END AS dl_byte_count,
  CASE WHEN isnan(ul_avg_thput_kbps) OR isinf(ul_avg_thput_kbps) THEN NULL ELSE ul_avg_thput_kbps END AS ul_avg_thput_kbps
FROM throughput_measures
WHERE (ExecutionId IS NOT NULL OR ExperimentId IS NOT NULL)
  AND time >= 946684800000000000 AND time < 4102444800000000000
