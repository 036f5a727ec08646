-- Throughput fields with at most one distinct value per experiment.
SELECT *, distinct_values <= 1 AS dropped FROM (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_avg_thput_kbps' AS field, count(DISTINCT CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END) AS distinct_values FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_statdtx_ratio' AS field, count(DISTINCT CASE WHEN isnan(dl_statdtx_ratio) THEN NULL ELSE dl_statdtx_ratio END) AS distinct_values FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_pdcch_ratio' AS field, count(DISTINCT CASE WHEN isnan(dl_pdcch_ratio) THEN NULL ELSE dl_pdcch_ratio END) AS distinct_values FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_ack_count' AS field, count(DISTINCT CASE WHEN isnan(dl_ack_count) THEN NULL ELSE dl_ack_count END) AS distinct_values FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_ack_ratio' AS field, count(DISTINCT CASE WHEN isnan(dl_ack_ratio) THEN NULL ELSE dl_ack_ratio END) AS distinct_values FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'dl_byte_count' AS field, count(DISTINCT CASE WHEN isnan(dl_byte_count) THEN NULL ELSE dl_byte_count END) AS distinct_values FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, 'ul_avg_thput_kbps' AS field, count(DISTINCT CASE WHEN isnan(ul_avg_thput_kbps) THEN NULL ELSE ul_avg_thput_kbps END) AS distinct_values FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL
)
