, numeric_cells AS (
  SELECT 'train' AS table_name, 'id' AS column_name, id::DOUBLE AS value FROM train
  UNION ALL SELECT 'train', 'fault_severity', fault_severity::DOUBLE FROM train
  UNION ALL SELECT 'test', 'id', id::DOUBLE FROM test
  UNION ALL SELECT 'severity_type', 'id', id::DOUBLE FROM severity_type
  UNION ALL SELECT 'event_type', 'id', id::DOUBLE FROM event_type
  UNION ALL SELECT 'resource_type', 'id', id::DOUBLE FROM resource_type
  UNION ALL SELECT 'log_feature', 'id', id::DOUBLE FROM log_feature
  UNION ALL SELECT 'log_feature', 'volume', volume::DOUBLE FROM log_feature
  UNION ALL SELECT 'log_feature', 'seq', seq::DOUBLE FROM log_feature)
SELECT table_name, column_name, count(value)::BIGINT AS count, avg(value)::DOUBLE AS mean,
       CASE WHEN count(value) >= 2 THEN stddev_samp(value) END::DOUBLE AS std,
       min(value)::DOUBLE AS min, quantile_cont(value, 0.25)::DOUBLE AS q25,
       quantile_cont(value, 0.5)::DOUBLE AS q50, quantile_cont(value, 0.75)::DOUBLE AS q75,
       max(value)::DOUBLE AS max
FROM numeric_cells GROUP BY table_name, column_name
