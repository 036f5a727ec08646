-- Throughput points with missing fields as zero.
SELECT time, datasource, ExecutionId, ExperimentId, iteration, host, cell_id,
  coalesce(CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END, 0.0) AS dl_avg_thput_kbps,
  coalesce(CASE WHEN isnan(dl_statdtx_ratio) THEN NULL ELSE dl_statdtx_ratio END, 0.0) AS dl_statdtx_ratio,
  coalesce(CASE WHEN isnan(dl_pdcch_ratio) THEN NULL ELSE dl_pdcch_ratio END, 0.0) AS dl_pdcch_ratio,
  coalesce(CASE WHEN isnan(dl_ack_count) THEN NULL ELSE dl_ack_count END, 0.0) AS dl_ack_count,
  coalesce(CASE WHEN isnan(dl_ack_ratio) THEN NULL ELSE dl_ack_ratio END, 0.0) AS dl_ack_ratio,
  coalesce(CASE WHEN isnan(dl_byte_count) THEN NULL ELSE dl_byte_count END, 0.0) AS dl_byte_count,
  coalesce(CASE WHEN isnan(ul_avg_thput_kbps) THEN NULL ELSE ul_avg_thput_kbps END, 0.0) AS ul_avg_thput_kbps
FROM throughput_measures
