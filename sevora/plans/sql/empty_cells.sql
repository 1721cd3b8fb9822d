SELECT 'train' AS table_name, id, NULL::BIGINT AS seq, 'location' AS column_name FROM train WHERE location = ''
UNION ALL SELECT 'test', id, NULL::BIGINT, 'location' FROM test WHERE location = ''
UNION ALL SELECT 'severity_type', id, NULL::BIGINT, 'severity_type' FROM severity_type WHERE severity_type = ''
UNION ALL SELECT 'event_type', id, NULL::BIGINT, 'event_type' FROM event_type WHERE event_type = ''
UNION ALL SELECT 'resource_type', id, NULL::BIGINT, 'resource_type' FROM resource_type WHERE resource_type = ''
UNION ALL SELECT 'log_feature', id, seq, 'log_feature' FROM log_feature WHERE log_feature = ''
