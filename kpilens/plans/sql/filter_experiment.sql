-- Throughput points of experiment 52, exact match under either tag.
SELECT time, datasource, ExecutionId, ExperimentId, iteration, host, cell_id, dl_avg_thput_kbps, dl_statdtx_ratio, dl_pdcch_ratio, dl_ack_count, dl_ack_ratio, dl_byte_count, ul_avg_thput_kbps FROM throughput_measures WHERE ExecutionId = '52' OR ExperimentId = '52'
