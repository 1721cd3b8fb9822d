, labelled AS (SELECT id, fault_severity FROM entities WHERE fault_severity >= 0),
carried AS (
  SELECT 'severity_type' AS table_name, id, code FROM (SELECT DISTINCT id, code FROM clean_severity)
  UNION ALL SELECT 'event_type', id, code FROM (SELECT DISTINCT id, code FROM clean_event)
  UNION ALL SELECT 'resource_type', id, code FROM (SELECT DISTINCT id, code FROM clean_resource)),
rates AS (
  SELECT c.table_name, c.code,
         count(*) FILTER (WHERE l.fault_severity = 0) AS n_0,
         count(*) FILTER (WHERE l.fault_severity = 1) AS n_1,
         count(*) FILTER (WHERE l.fault_severity = 2) AS n_2
  FROM carried c JOIN labelled l ON l.id = c.id GROUP BY c.table_name, c.code)
SELECT table_name, code, n_0::BIGINT AS n_0, n_1::BIGINT AS n_1, n_2::BIGINT AS n_2,
       (n_2 / (n_0 + n_1 + n_2))::DOUBLE AS share_2
FROM rates
