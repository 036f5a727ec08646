-- One row per experiment with metadata, iterations, volume and z-score outlier buckets.
WITH frame AS (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, make_timestamp((time - (time % 1000000000)) // 1000) AS time,
    avg(CASE WHEN isnan(dl_avg_thput_kbps) THEN NULL ELSE dl_avg_thput_kbps END) AS dl_avg_thput_kbps,
    avg(CASE WHEN isnan(dl_statdtx_ratio) THEN NULL ELSE dl_statdtx_ratio END) AS dl_statdtx_ratio,
    avg(CASE WHEN isnan(dl_pdcch_ratio) THEN NULL ELSE dl_pdcch_ratio END) AS dl_pdcch_ratio,
    avg(CASE WHEN isnan(dl_ack_count) THEN NULL ELSE dl_ack_count END) AS dl_ack_count,
    avg(CASE WHEN isnan(dl_ack_ratio) THEN NULL ELSE dl_ack_ratio END) AS dl_ack_ratio,
    avg(CASE WHEN isnan(dl_byte_count) THEN NULL ELSE dl_byte_count END) AS dl_byte_count,
    avg(CASE WHEN isnan(ul_avg_thput_kbps) THEN NULL ELSE ul_avg_thput_kbps END) AS ul_avg_thput_kbps
  FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL
),
zstats AS (
  SELECT experiment_id,
    avg(dl_avg_thput_kbps) AS m0, stddev_samp(dl_avg_thput_kbps) AS s0,
    avg(dl_statdtx_ratio) AS m1, stddev_samp(dl_statdtx_ratio) AS s1,
    avg(dl_pdcch_ratio) AS m2, stddev_samp(dl_pdcch_ratio) AS s2,
    avg(dl_ack_count) AS m3, stddev_samp(dl_ack_count) AS s3,
    avg(dl_ack_ratio) AS m4, stddev_samp(dl_ack_ratio) AS s4,
    avg(dl_byte_count) AS m5, stddev_samp(dl_byte_count) AS s5,
    avg(ul_avg_thput_kbps) AS m6, stddev_samp(ul_avg_thput_kbps) AS s6
  FROM frame GROUP BY experiment_id
),
zflag AS (
  SELECT f.*, (coalesce(s0 > 0 AND abs(dl_avg_thput_kbps - m0) / s0 > 3, false)
    OR coalesce(s1 > 0 AND abs(dl_statdtx_ratio - m1) / s1 > 3, false)
    OR coalesce(s2 > 0 AND abs(dl_pdcch_ratio - m2) / s2 > 3, false)
    OR coalesce(s3 > 0 AND abs(dl_ack_count - m3) / s3 > 3, false)
    OR coalesce(s4 > 0 AND abs(dl_ack_ratio - m4) / s4 > 3, false)
    OR coalesce(s5 > 0 AND abs(dl_byte_count - m5) / s5 > 3, false)
    OR coalesce(s6 > 0 AND abs(ul_avg_thput_kbps - m6) / s6 > 3, false)) AS outliers
  FROM frame f JOIN zstats USING (experiment_id)
),
meta AS (
  SELECT ExecutionId AS experiment_id,
    arg_max(Network, time) FILTER (WHERE Network IS NOT NULL) AS network,
    arg_max(Verdict, time) FILTER (WHERE Verdict IS NOT NULL) AS verdict,
    arg_max(Iterations, time) FILTER (WHERE Iterations IS NOT NULL) AS planned_iterations
  FROM execution_metadata GROUP BY ExecutionId
),
vol AS (
  SELECT coalesce(ExecutionId, ExperimentId) AS experiment_id, count(DISTINCT iteration) AS recorded_iterations, count(*) AS points
  FROM throughput_measures WHERE coalesce(ExecutionId, ExperimentId) IS NOT NULL GROUP BY ALL
),
b AS (SELECT experiment_id, count(*) AS buckets, count(*) FILTER (WHERE outliers) AS outlier_buckets FROM zflag GROUP BY ALL)
SELECT v.experiment_id, m.network, m.verdict, m.planned_iterations, v.recorded_iterations, v.points, b.buckets, b.outlier_buckets,
  CASE WHEN m.planned_iterations IS NULL THEN NULL ELSE v.recorded_iterations = m.planned_iterations END AS complete
FROM vol v LEFT JOIN b USING (experiment_id) LEFT JOIN meta m USING (experiment_id)
