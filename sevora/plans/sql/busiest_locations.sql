, per_location AS (
  SELECT location_id, count(*) AS incidents, count(*) FILTER (WHERE fault_severity = 2) AS n_2
  FROM entities GROUP BY location_id)
SELECT (row_number() OVER (ORDER BY incidents DESC, location_id))::INTEGER AS rank, location_id,
       incidents::BIGINT AS incidents, n_2::BIGINT AS n_2,
       (incidents / (SELECT count(*) FROM entities))::DOUBLE AS share_of_all
FROM per_location ORDER BY incidents DESC, location_id LIMIT 20
