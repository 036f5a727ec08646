-- Syslog messages per experiment, hour and normalised severity.
SELECT ExecutionId AS experiment_id, make_timestamp((time - (time % 3600000000000)) // 1000) AS hour,
  lower(trim(severity)) AS severity, count(*) AS messages
FROM syslog GROUP BY ALL
