, per_id AS (
  SELECT id, count(*) AS log_rows, count(DISTINCT code) AS distinct_codes FROM clean_log GROUP BY id)
SELECT (row_number() OVER (ORDER BY log_rows DESC, id))::INTEGER AS rank, id,
       log_rows::BIGINT AS log_rows, distinct_codes::BIGINT AS distinct_codes,
       id IN (SELECT id FROM entities) AS known
FROM per_id ORDER BY log_rows DESC, id LIMIT 20
