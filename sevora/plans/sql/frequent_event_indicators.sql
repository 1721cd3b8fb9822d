SELECT DISTINCT e.id, 'event_type_' || e.code::VARCHAR AS feature_name, 1 AS value
FROM clean_event e
JOIN event_levels l ON l.code = e.code AND l.frequent
WHERE e.id IN (SELECT id FROM survivors)
