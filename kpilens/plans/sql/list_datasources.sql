-- Distinct (datasource, measurement) pairs holding points.
SELECT DISTINCT datasource, 'throughput_measures' AS measurement FROM throughput_measures
UNION SELECT DISTINCT datasource, 'adb_resource_agent' FROM adb_resource_agent
UNION SELECT DISTINCT datasource, 'adb_ping_agent' FROM adb_ping_agent
UNION SELECT DISTINCT datasource, 'syslog' FROM syslog
UNION SELECT DISTINCT datasource, 'execution_metadata' FROM execution_metadata
