, known AS (SELECT id FROM train UNION SELECT id FROM test),
child AS (
  SELECT 'severity_type' AS table_name, id FROM severity_type
  UNION ALL SELECT 'event_type', id FROM event_type
  UNION ALL SELECT 'resource_type', id FROM resource_type
  UNION ALL SELECT 'log_feature', id FROM log_feature)
SELECT table_name, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM known))::BIGINT AS orphan_rows,
       count(DISTINCT id) FILTER (WHERE id NOT IN (SELECT id FROM known))::BIGINT AS orphan_ids
FROM child GROUP BY table_name
