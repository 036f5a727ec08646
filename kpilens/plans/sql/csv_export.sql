-- Ping-agent points after a CSV round trip: unchanged except NaN as null.
SELECT time, datasource, ExecutionId, ExperimentId, iteration, host, CASE WHEN isnan(delay_ms) THEN NULL ELSE delay_ms END AS delay_ms, Success
FROM adb_ping_agent
