SELECT e.location_id, date_trunc('hour', t.logged_at)::TIMESTAMP AS hour_start,
       count(*)::BIGINT AS log_lines, count(DISTINCT t.id)::BIGINT AS incidents
FROM log_time t JOIN entities e ON e.id = t.id
WHERE t.logged_at IS NOT NULL
GROUP BY 1, 2
