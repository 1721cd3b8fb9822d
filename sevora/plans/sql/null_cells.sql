SELECT 'train' AS table_name, id, NULL::BIGINT AS seq, 'id' AS column_name FROM train WHERE id IS NULL
UNION ALL SELECT 'train', id, NULL::BIGINT, 'location' FROM train WHERE location IS NULL
UNION ALL SELECT 'train', id, NULL::BIGINT, 'fault_severity' FROM train WHERE fault_severity IS NULL
UNION ALL SELECT 'test', id, NULL::BIGINT, 'id' FROM test WHERE id IS NULL
UNION ALL SELECT 'test', id, NULL::BIGINT, 'location' FROM test WHERE location IS NULL
UNION ALL SELECT 'severity_type', id, NULL::BIGINT, 'id' FROM severity_type WHERE id IS NULL
UNION ALL SELECT 'severity_type', id, NULL::BIGINT, 'severity_type' FROM severity_type WHERE severity_type IS NULL
UNION ALL SELECT 'event_type', id, NULL::BIGINT, 'id' FROM event_type WHERE id IS NULL
UNION ALL SELECT 'event_type', id, NULL::BIGINT, 'event_type' FROM event_type WHERE event_type IS NULL
UNION ALL SELECT 'resource_type', id, NULL::BIGINT, 'id' FROM resource_type WHERE id IS NULL
UNION ALL SELECT 'resource_type', id, NULL::BIGINT, 'resource_type' FROM resource_type WHERE resource_type IS NULL
UNION ALL SELECT 'log_feature', id, seq, 'id' FROM log_feature WHERE id IS NULL
UNION ALL SELECT 'log_feature', id, seq, 'log_feature' FROM log_feature WHERE log_feature IS NULL
UNION ALL SELECT 'log_feature', id, seq, 'volume' FROM log_feature WHERE volume IS NULL
UNION ALL SELECT 'log_feature', id, seq, 'seq' FROM log_feature WHERE seq IS NULL
