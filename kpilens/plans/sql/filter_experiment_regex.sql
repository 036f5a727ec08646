-- Throughput points whose id tags contain a match of '52'.
SELECT time, datasource, ExecutionId, ExperimentId, iteration, host, cell_id, dl_avg_thput_kbps, dl_statdtx_ratio, dl_pdcch_ratio, dl_ack_count, dl_ack_ratio, dl_byte_count, ul_avg_thput_kbps FROM throughput_measures
WHERE coalesce(regexp_matches(ExecutionId, '52'), false) OR coalesce(regexp_matches(ExperimentId, '52'), false)
