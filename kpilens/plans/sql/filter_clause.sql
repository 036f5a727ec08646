-- Throughput points with downlink throughput above 10000 (NaN fails).
SELECT time, datasource, ExecutionId, ExperimentId, iteration, host, cell_id, dl_avg_thput_kbps, dl_statdtx_ratio, dl_pdcch_ratio, dl_ack_count, dl_ack_ratio, dl_byte_count, ul_avg_thput_kbps FROM throughput_measures WHERE CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END > 10000
