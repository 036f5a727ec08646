-- Resource-agent points after a JSON round trip: unchanged except NaN as null.
SELECT time, datasource, ExecutionId, ExperimentId, iteration, hostname, appname, available_ram_mb,
  CASE WHEN isnan(used_cpu_pct) THEN NULL ELSE used_cpu_pct END AS used_cpu_pct, CASE WHEN isnan(SNR) THEN NULL ELSE SNR END AS SNR, CASE WHEN isnan(RSSI) THEN NULL ELSE RSSI END AS RSSI, total_ram
FROM adb_resource_agent
