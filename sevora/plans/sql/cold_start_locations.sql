, per_location AS (
  SELECT location_id, count(*) FILTER (WHERE fault_severity = -1) AS unlabelled,
         count(*) FILTER (WHERE fault_severity IN (0, 1, 2)) AS labelled
  FROM entities GROUP BY location_id)
SELECT location_id, unlabelled::BIGINT AS unlabelled, labelled::BIGINT AS labelled, labelled = 0 AS cold
FROM per_location WHERE unlabelled > 0
