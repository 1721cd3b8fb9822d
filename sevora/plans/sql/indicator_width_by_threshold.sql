, thresholds AS (SELECT t::INTEGER AS threshold FROM (VALUES (5), (10), (20), (50), (100)) AS v(t)),
best_event AS (
  SELECT e.id, max(l.row_count) AS best
  FROM clean_event e JOIN event_levels l ON l.code = e.code
  WHERE e.id IN (SELECT id FROM survivors) GROUP BY e.id)
SELECT threshold, 'event' AS kind,
       (SELECT count(*) FROM event_levels WHERE row_count > threshold)::BIGINT AS columns,
       (SELECT count(*) FROM best_event WHERE best > threshold)::BIGINT AS covered_rows
FROM thresholds
UNION ALL
SELECT threshold, 'location',
       (SELECT count(*) FROM location_levels WHERE location_count > threshold)::BIGINT,
       (SELECT count(*) FROM ranks WHERE location_count > threshold)::BIGINT
FROM thresholds
