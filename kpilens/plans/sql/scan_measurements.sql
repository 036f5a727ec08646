-- Resource and ping points as one table, tagged with the measurement name.
SELECT 'adb_resource_agent' AS measurement, make_timestamp((time - (time % 1000)) // 1000) AS time,
  datasource, ExecutionId, ExperimentId, iteration, hostname, appname, available_ram_mb, used_cpu_pct, SNR, RSSI, total_ram,
  NULL::VARCHAR AS host, NULL::DOUBLE AS delay_ms, NULL::BOOLEAN AS Success
FROM adb_resource_agent
UNION ALL
SELECT 'adb_ping_agent', make_timestamp((time - (time % 1000)) // 1000),
  datasource, ExecutionId, ExperimentId, iteration, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  host, delay_ms, Success
FROM adb_ping_agent
