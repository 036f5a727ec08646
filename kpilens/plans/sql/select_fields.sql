-- Time and two throughput fields.
SELECT time, dl_ack_count, dl_byte_count FROM throughput_measures
