, timed AS (
  SELECT l.id, l.code, t.logged_at FROM clean_log l JOIN log_time t ON t.seq = l.seq WHERE t.logged_at IS NOT NULL),
began AS (
  SELECT e.id, e.fault_severity, e.location_id, ec.event_type_count, b.started_at
  FROM entities e JOIN event_counts ec ON ec.id = e.id
       JOIN (SELECT id, min(logged_at) AS started_at FROM timed GROUP BY id) b ON b.id = e.id),
first_hour AS (
  SELECT t.id, count(*)::BIGINT AS n, max(code)::INTEGER AS high, median(code)::DOUBLE AS middle,
         avg(code)::DOUBLE AS average, min(code)::INTEGER AS low
  FROM timed t JOIN began b ON b.id = t.id WHERE t.logged_at < b.started_at + INTERVAL 1 HOUR GROUP BY t.id),
site_past AS (
  SELECT a.id, count(b.id)::BIGINT AS site_earlier,
         count(CASE WHEN b.started_at >= a.started_at - INTERVAL 24 HOUR THEN 1 END)::BIGINT AS site_last_day
  FROM began a LEFT JOIN began b ON b.location_id = a.location_id AND b.started_at < a.started_at GROUP BY a.id)
SELECT b.id, b.fault_severity, b.location_id, b.started_at,
       c.severity_type_1, c.severity_type_2, c.severity_type_3, c.severity_type_4, c.severity_type_5,
       b.event_type_count, c.resource_type_count,
       c.resource_type_1, c.resource_type_2, c.resource_type_3, c.resource_type_4, c.resource_type_5,
       c.resource_type_6, c.resource_type_7, c.resource_type_8, c.resource_type_9, c.resource_type_10,
       h.n AS count_log_feature, h.high AS max_log_feature, h.middle AS median_log_feature,
       h.average AS mean_log_feature, h.low AS min_log_feature, p.site_earlier, p.site_last_day
FROM began b JOIN core c ON c.id = b.id JOIN first_hour h ON h.id = b.id JOIN site_past p ON p.id = b.id
