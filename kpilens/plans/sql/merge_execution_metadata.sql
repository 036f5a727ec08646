-- One current row per execution: each column's latest non-null value.
SELECT ExecutionId,
  arg_max(datasource, time) FILTER (WHERE datasource IS NOT NULL) AS datasource,
  arg_max(ExperimentId, time) FILTER (WHERE ExperimentId IS NOT NULL) AS ExperimentId,
  arg_max(test_case, time) FILTER (WHERE test_case IS NOT NULL) AS test_case,
  arg_max(Operator, time) FILTER (WHERE Operator IS NOT NULL) AS Operator,
  arg_max(Network, time) FILTER (WHERE Network IS NOT NULL) AS Network,
  arg_max(awgn_state, time) FILTER (WHERE awgn_state IS NOT NULL) AS awgn_state,
  arg_max(cell_id, time) FILTER (WHERE cell_id IS NOT NULL) AS cell_id,
  arg_max(Iterations, time) FILTER (WHERE Iterations IS NOT NULL) AS Iterations,
  arg_max(DateTime, time) FILTER (WHERE DateTime IS NOT NULL) AS DateTime,
  arg_max(Verdict, time) FILTER (WHERE Verdict IS NOT NULL) AS Verdict,
  arg_max(Comments, time) FILTER (WHERE Comments IS NOT NULL) AS Comments,
  min(time) AS first_time, max(time) AS last_time, count(*) AS points
FROM execution_metadata GROUP BY ExecutionId
