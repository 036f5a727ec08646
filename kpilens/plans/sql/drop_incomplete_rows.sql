-- Resource-agent rows with all four kept fields present.
SELECT * FROM adb_resource_agent
WHERE available_ram_mb IS NOT NULL AND CASE WHEN isnan(used_cpu_pct) THEN NULL ELSE used_cpu_pct END IS NOT NULL AND CASE WHEN isnan(SNR) THEN NULL ELSE SNR END IS NOT NULL AND CASE WHEN isnan(RSSI) THEN NULL ELSE RSSI END IS NOT NULL
