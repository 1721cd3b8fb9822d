, all_rows AS (
  SELECT id, 'train' AS src, location, fault_severity FROM train
  UNION ALL SELECT id, 'test', location, NULL::INTEGER FROM test),
per_id AS (
  SELECT id, count(*) FILTER (WHERE src = 'train') AS train_rows,
         count(*) FILTER (WHERE src = 'test') AS test_rows
  FROM all_rows GROUP BY id),
versions AS (
  SELECT id, count(*) AS distinct_versions
  FROM (SELECT DISTINCT id, src, location, fault_severity FROM all_rows) GROUP BY id)
SELECT p.id, p.train_rows::BIGINT AS train_rows, p.test_rows::BIGINT AS test_rows,
       v.distinct_versions::BIGINT AS distinct_versions,
       CASE WHEN p.train_rows > 0 AND p.test_rows > 0 THEN 'both_tables'
            WHEN v.distinct_versions > 1 THEN 'conflict' ELSE 'repeat' END AS kind
FROM per_id p JOIN versions v ON v.id = p.id
WHERE p.train_rows + p.test_rows > 1
