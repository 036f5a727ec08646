-- Throughput points of experiments tester001 may see, plus the landing experiment 52.
WITH allowed AS (
  SELECT ExecutionId AS id FROM access_grants WHERE lower(trim(user_name)) = 'tester001' AND revoked_at IS NULL
  UNION SELECT '52'
)
SELECT time, datasource, ExecutionId, ExperimentId, iteration, host, cell_id, dl_avg_thput_kbps, dl_statdtx_ratio, dl_pdcch_ratio, dl_ack_count, dl_ack_ratio, dl_byte_count, ul_avg_thput_kbps FROM throughput_measures
WHERE ExecutionId IN (SELECT id FROM allowed) OR ExperimentId IN (SELECT id FROM allowed)
