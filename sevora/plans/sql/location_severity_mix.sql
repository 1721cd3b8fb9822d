, mix AS (
  SELECT location_id, count(*) AS n_total,
         count(*) FILTER (WHERE fault_severity = 0) AS n_0,
         count(*) FILTER (WHERE fault_severity = 1) AS n_1,
         count(*) FILTER (WHERE fault_severity = 2) AS n_2,
         count(*) FILTER (WHERE fault_severity = -1) AS n_unlabelled
  FROM entities GROUP BY location_id)
SELECT location_id, n_total::BIGINT AS n_total, n_0::BIGINT AS n_0, n_1::BIGINT AS n_1,
       n_2::BIGINT AS n_2, n_unlabelled::BIGINT AS n_unlabelled,
       CASE WHEN n_0 + n_1 + n_2 > 0 THEN n_2 / (n_0 + n_1 + n_2) END::DOUBLE AS share_2
FROM mix
