-- KPI columns with at least one value per experiment, bookkeeping columns left out.
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_avg_thput_kbps' AS kpi, 'throughput_measures' AS measurement FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL HAVING count(CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END) > 0
UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_statdtx_ratio' AS kpi, 'throughput_measures' AS measurement FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL HAVING count(CASE WHEN isnan(dl_statdtx_ratio) THEN NULL ELSE dl_statdtx_ratio END) > 0
UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_pdcch_ratio' AS kpi, 'throughput_measures' AS measurement FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL HAVING count(CASE WHEN isnan(dl_pdcch_ratio) THEN NULL ELSE dl_pdcch_ratio END) > 0
UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_ack_count' AS kpi, 'throughput_measures' AS measurement FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL HAVING count(CASE WHEN isnan(dl_ack_count) THEN NULL ELSE dl_ack_count END) > 0
UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_ack_ratio' AS kpi, 'throughput_measures' AS measurement FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL HAVING count(CASE WHEN isnan(dl_ack_ratio) THEN NULL ELSE dl_ack_ratio END) > 0
UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_byte_count' AS kpi, 'throughput_measures' AS measurement FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL HAVING count(CASE WHEN isnan(dl_byte_count) THEN NULL ELSE dl_byte_count END) > 0
UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'ul_avg_thput_kbps' AS kpi, 'throughput_measures' AS measurement FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL HAVING count(CASE WHEN isnan(ul_avg_thput_kbps) THEN NULL ELSE ul_avg_thput_kbps END) > 0
UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'available_ram_mb' AS kpi, 'adb_resource_agent' AS measurement FROM adb_resource_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL HAVING count(available_ram_mb) > 0
UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'SNR' AS kpi, 'adb_resource_agent' AS measurement FROM adb_resource_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL HAVING count(CASE WHEN isnan(SNR) THEN NULL ELSE SNR END) > 0
UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'RSSI' AS kpi, 'adb_resource_agent' AS measurement FROM adb_resource_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL HAVING count(CASE WHEN isnan(RSSI) THEN NULL ELSE RSSI END) > 0
UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'delay_ms' AS kpi, 'adb_ping_agent' AS measurement FROM adb_ping_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL HAVING count(CASE WHEN isnan(delay_ms) THEN NULL ELSE delay_ms END) > 0
