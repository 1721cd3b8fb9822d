SELECT 'train' AS table_name, location AS raw_value, location_id AS code,
       CASE WHEN location_id IS NOT NULL THEN 'location_' || location_id::VARCHAR END AS level_name,
       count(*)::BIGINT AS rows
FROM parsed_train WHERE location IS NOT NULL GROUP BY location, location_id
UNION ALL
SELECT 'test', location, location_id, CASE WHEN location_id IS NOT NULL THEN 'location_' || location_id::VARCHAR END, count(*)
FROM parsed_test WHERE location IS NOT NULL GROUP BY location, location_id
UNION ALL
SELECT 'severity_type', severity_type, code, CASE WHEN code IS NOT NULL THEN 'severity_type_' || code::VARCHAR END, count(*)
FROM parsed_severity WHERE severity_type IS NOT NULL GROUP BY severity_type, code
UNION ALL
SELECT 'event_type', event_type, code, CASE WHEN code IS NOT NULL THEN 'event_type_' || code::VARCHAR END, count(*)
FROM parsed_event WHERE event_type IS NOT NULL GROUP BY event_type, code
UNION ALL
SELECT 'resource_type', resource_type, code, CASE WHEN code IS NOT NULL THEN 'resource_type_' || code::VARCHAR END, count(*)
FROM parsed_resource WHERE resource_type IS NOT NULL GROUP BY resource_type, code
UNION ALL
SELECT 'log_feature', log_feature, code, CASE WHEN code IS NOT NULL THEN 'feature_' || code::VARCHAR END, count(*)
FROM parsed_log WHERE log_feature IS NOT NULL GROUP BY log_feature, code
