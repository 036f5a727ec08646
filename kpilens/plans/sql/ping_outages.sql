-- Runs of failed pings per host, with the radio quality and logged errors of the same time.
WITH moments AS (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, host, time, bool_or(Success) AS ok
  FROM adb_ping_agent WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL AND Success IS NOT NULL GROUP BY ALL
), runs AS (
  SELECT *, count(*) FILTER (ok) OVER (PARTITION BY experiment_id, host ORDER BY time) AS run,
    min(time) FILTER (ok) OVER (PARTITION BY experiment_id, host ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS recovered_time
  FROM moments
), outages AS (
  SELECT experiment_id, host, min(time) AS start_time, max(time) AS end_time, any_value(recovered_time) AS recovered_time, count(*) AS failed_pings
  FROM runs WHERE NOT ok GROUP BY experiment_id, host, run
), radio AS (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, time, SNR FROM adb_resource_agent WHERE SNR IS NOT NULL AND NOT isnan(SNR)
), usual AS (
  SELECT experiment_id, median(SNR) AS usual_snr FROM radio GROUP BY ALL
), numbered AS (
  SELECT row_number() OVER () AS n, * FROM outages
), quality AS (
  SELECT n, median(SNR) AS snr FROM numbered o JOIN radio r ON r.experiment_id = o.experiment_id AND r.time >= start_time
    AND (r.time < recovered_time OR recovered_time IS NULL AND r.time <= end_time) GROUP BY n
), faults AS (
  SELECT n, count(*) AS errors FROM numbered o JOIN syslog s ON s.ExecutionId = o.experiment_id AND s.time >= start_time
    AND (s.time < recovered_time OR recovered_time IS NULL AND s.time <= end_time)
  WHERE lower(trim(severity)) IN ('emerg', 'alert', 'crit', 'err', 'error') GROUP BY n
)
SELECT experiment_id, host, start_time, end_time, recovered_time, failed_pings, snr, usual_snr, coalesce(errors, 0) AS errors
FROM numbered LEFT JOIN quality USING (n) LEFT JOIN faults USING (n) LEFT JOIN usual USING (experiment_id)
