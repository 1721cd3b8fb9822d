SELECT table_name, position::INTEGER AS position, id, category, fault_severity::INTEGER AS fault_severity,
       volume::INTEGER AS volume, seq::BIGINT AS seq
FROM (
  SELECT * FROM (SELECT 'train' AS table_name, row_number() OVER (ORDER BY id, location NULLS FIRST) AS position,
                        id, location AS category, fault_severity, NULL AS volume, NULL AS seq FROM train)
  WHERE position <= 5
  UNION ALL
  SELECT * FROM (SELECT 'test', row_number() OVER (ORDER BY id, location NULLS FIRST) AS p, id, location, NULL, NULL, NULL FROM test) WHERE p <= 5
  UNION ALL
  SELECT * FROM (SELECT 'severity_type', row_number() OVER (ORDER BY id, severity_type NULLS FIRST) AS p, id, severity_type, NULL, NULL, NULL FROM severity_type) WHERE p <= 5
  UNION ALL
  SELECT * FROM (SELECT 'event_type', row_number() OVER (ORDER BY id, event_type NULLS FIRST) AS p, id, event_type, NULL, NULL, NULL FROM event_type) WHERE p <= 5
  UNION ALL
  SELECT * FROM (SELECT 'resource_type', row_number() OVER (ORDER BY id, resource_type NULLS FIRST) AS p, id, resource_type, NULL, NULL, NULL FROM resource_type) WHERE p <= 5
  UNION ALL
  SELECT * FROM (SELECT 'log_feature', row_number() OVER (ORDER BY seq, id) AS p, id, log_feature, NULL, volume, seq FROM log_feature) WHERE p <= 5)
