-- Numeric features and the target as label.
SELECT dl_statdtx_ratio, dl_pdcch_ratio, dl_ack_count, dl_ack_ratio, ul_avg_thput_kbps, dl_avg_thput_kbps AS label
FROM throughput_measures
