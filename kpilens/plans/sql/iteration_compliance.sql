-- Distinct iterations recording each KPI per experiment, against 25.
SELECT *, CASE WHEN iterations = 25 THEN 'compliant' WHEN iterations < 25 THEN 'fewer' ELSE 'more' END AS status FROM (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_avg_thput_kbps' AS kpi, count(DISTINCT iteration) AS iterations FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_statdtx_ratio' AS kpi, count(DISTINCT iteration) AS iterations FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND CASE WHEN isnan(dl_statdtx_ratio) THEN NULL ELSE dl_statdtx_ratio END IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_pdcch_ratio' AS kpi, count(DISTINCT iteration) AS iterations FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND CASE WHEN isnan(dl_pdcch_ratio) THEN NULL ELSE dl_pdcch_ratio END IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_ack_count' AS kpi, count(DISTINCT iteration) AS iterations FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND CASE WHEN isnan(dl_ack_count) THEN NULL ELSE dl_ack_count END IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_ack_ratio' AS kpi, count(DISTINCT iteration) AS iterations FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND CASE WHEN isnan(dl_ack_ratio) THEN NULL ELSE dl_ack_ratio END IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_byte_count' AS kpi, count(DISTINCT iteration) AS iterations FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND CASE WHEN isnan(dl_byte_count) THEN NULL ELSE dl_byte_count END IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'ul_avg_thput_kbps' AS kpi, count(DISTINCT iteration) AS iterations FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND CASE WHEN isnan(ul_avg_thput_kbps) THEN NULL ELSE ul_avg_thput_kbps END IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'available_ram_mb' AS kpi, count(DISTINCT iteration) AS iterations FROM adb_resource_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND available_ram_mb IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'SNR' AS kpi, count(DISTINCT iteration) AS iterations FROM adb_resource_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND CASE WHEN isnan(SNR) THEN NULL ELSE SNR END IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'RSSI' AS kpi, count(DISTINCT iteration) AS iterations FROM adb_resource_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND CASE WHEN isnan(RSSI) THEN NULL ELSE RSSI END IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'delay_ms' AS kpi, count(DISTINCT iteration) AS iterations FROM adb_ping_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND CASE WHEN isnan(delay_ms) THEN NULL ELSE delay_ms END IS NOT NULL AND iteration IS NOT NULL GROUP BY ALL
)
