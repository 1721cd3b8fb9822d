SELECT 'train' AS table_name, count(*)::BIGINT AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM train))::BIGINT AS distinct_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM train)))::BIGINT AS exact_copies,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, location FROM train)))::BIGINT AS repeated_pairs
FROM train
UNION ALL
SELECT 'test', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM test)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM test)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, location FROM test)) FROM test
UNION ALL
SELECT 'severity_type', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM severity_type)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM severity_type)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, severity_type FROM severity_type)) FROM severity_type
UNION ALL
SELECT 'event_type', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM event_type)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM event_type)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, event_type FROM event_type)) FROM event_type
UNION ALL
SELECT 'resource_type', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM resource_type)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM resource_type)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, resource_type FROM resource_type)) FROM resource_type
UNION ALL
SELECT 'log_feature', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM log_feature)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM log_feature)),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, log_feature FROM log_feature)) FROM log_feature
