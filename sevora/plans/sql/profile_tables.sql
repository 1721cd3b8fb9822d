SELECT table_name, column_name, position::INTEGER AS position, spark_type,
       row_count::BIGINT AS row_count, non_null_count::BIGINT AS non_null_count,
       (row_count - non_null_count)::BIGINT AS null_count, empty_count::BIGINT AS empty_count
FROM (
  SELECT 'train' AS table_name, 'id' AS column_name, 0 AS position, 'bigint' AS spark_type, count(*) AS row_count, count(id) AS non_null_count, 0 AS empty_count FROM train
  UNION ALL SELECT 'train', 'location', 1, 'string', count(*), count(location), count(*) FILTER (WHERE location = '') FROM train
  UNION ALL SELECT 'train', 'fault_severity', 2, 'int', count(*), count(fault_severity), 0 FROM train
  UNION ALL SELECT 'test', 'id', 0, 'bigint', count(*), count(id), 0 FROM test
  UNION ALL SELECT 'test', 'location', 1, 'string', count(*), count(location), count(*) FILTER (WHERE location = '') FROM test
  UNION ALL SELECT 'severity_type', 'id', 0, 'bigint', count(*), count(id), 0 FROM severity_type
  UNION ALL SELECT 'severity_type', 'severity_type', 1, 'string', count(*), count(severity_type), count(*) FILTER (WHERE severity_type = '') FROM severity_type
  UNION ALL SELECT 'event_type', 'id', 0, 'bigint', count(*), count(id), 0 FROM event_type
  UNION ALL SELECT 'event_type', 'event_type', 1, 'string', count(*), count(event_type), count(*) FILTER (WHERE event_type = '') FROM event_type
  UNION ALL SELECT 'resource_type', 'id', 0, 'bigint', count(*), count(id), 0 FROM resource_type
  UNION ALL SELECT 'resource_type', 'resource_type', 1, 'string', count(*), count(resource_type), count(*) FILTER (WHERE resource_type = '') FROM resource_type
  UNION ALL SELECT 'log_feature', 'id', 0, 'bigint', count(*), count(id), 0 FROM log_feature
  UNION ALL SELECT 'log_feature', 'log_feature', 1, 'string', count(*), count(log_feature), count(*) FILTER (WHERE log_feature = '') FROM log_feature
  UNION ALL SELECT 'log_feature', 'volume', 2, 'int', count(*), count(volume), 0 FROM log_feature
  UNION ALL SELECT 'log_feature', 'seq', 3, 'bigint', count(*), count(seq), 0 FROM log_feature)
