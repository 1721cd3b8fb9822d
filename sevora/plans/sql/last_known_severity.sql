, known AS (
  SELECT c.id, c.location_id, c.loc_rank_ascend, k.id AS known_id, k.fault_severity AS known_severity,
         k.loc_rank_ascend AS known_rank,
         row_number() OVER (PARTITION BY c.id ORDER BY k.log_order DESC NULLS LAST) AS nth
  FROM core c LEFT JOIN core k
    ON k.location_id = c.location_id AND k.log_order < c.log_order AND k.fault_severity >= 0)
SELECT id, location_id, known_id, known_severity, (loc_rank_ascend - known_rank)::BIGINT AS incidents_since
FROM known WHERE nth = 1
