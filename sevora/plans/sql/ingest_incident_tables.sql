, counts AS (
  SELECT 'train' AS table_name, (SELECT count(*) FROM train) AS rows_read, (SELECT count(*) FROM clean_train) AS rows_clean
  UNION ALL SELECT 'test', (SELECT count(*) FROM test), (SELECT count(*) FROM clean_test)
  UNION ALL SELECT 'severity_type', (SELECT count(*) FROM severity_type), (SELECT count(*) FROM clean_severity)
  UNION ALL SELECT 'event_type', (SELECT count(*) FROM event_type), (SELECT count(*) FROM clean_event)
  UNION ALL SELECT 'resource_type', (SELECT count(*) FROM resource_type), (SELECT count(*) FROM clean_resource)
  UNION ALL SELECT 'log_feature', (SELECT count(*) FROM log_feature), (SELECT count(*) FROM clean_log))
SELECT table_name, rows_read::BIGINT AS rows_read, rows_clean::BIGINT AS rows_clean,
       (rows_read - rows_clean)::BIGINT AS rows_quarantined
FROM counts
