SELECT 'train' AS table_name, id, location AS raw_value,
       CASE WHEN location IS NULL THEN 'null_value' WHEN location_id IS NULL THEN 'malformed' ELSE 'bad_label' END AS reason,
       NULL::BIGINT AS seq
FROM parsed_train WHERE location_id IS NULL OR NOT coalesce(fault_severity IN (0, 1, 2), false)
UNION ALL
SELECT 'test', id, location, CASE WHEN location IS NULL THEN 'null_value' ELSE 'malformed' END, NULL::BIGINT
FROM parsed_test WHERE location_id IS NULL
UNION ALL
SELECT 'severity_type', id, severity_type, CASE WHEN severity_type IS NULL THEN 'null_value' ELSE 'malformed' END, NULL::BIGINT
FROM parsed_severity WHERE code IS NULL
UNION ALL
SELECT 'event_type', id, event_type, CASE WHEN event_type IS NULL THEN 'null_value' ELSE 'malformed' END, NULL::BIGINT
FROM parsed_event WHERE code IS NULL
UNION ALL
SELECT 'resource_type', id, resource_type, CASE WHEN resource_type IS NULL THEN 'null_value' ELSE 'malformed' END, NULL::BIGINT
FROM parsed_resource WHERE code IS NULL
UNION ALL
SELECT 'log_feature', id, log_feature, CASE WHEN log_feature IS NULL THEN 'null_value' ELSE 'malformed' END, seq
FROM parsed_log WHERE code IS NULL
