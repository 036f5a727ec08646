-- Ping-agent points loaded back from CSV: time as TIMESTAMP, NaN as null.
SELECT make_timestamp((time - (time % 1000)) // 1000) AS time, datasource, ExecutionId, ExperimentId, iteration, host,
  CASE WHEN isnan(delay_ms) THEN NULL ELSE delay_ms END AS delay_ms, Success
FROM adb_ping_agent
