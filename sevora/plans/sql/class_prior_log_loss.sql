, counts AS (
  SELECT count(*)::DOUBLE AS n,
         count(*) FILTER (WHERE fault_severity = 0)::DOUBLE AS n0,
         count(*) FILTER (WHERE fault_severity = 1)::DOUBLE AS n1,
         count(*) FILTER (WHERE fault_severity = 2)::DOUBLE AS n2
  FROM core WHERE fault_severity >= 0)
SELECT n::BIGINT AS rows, n0 / n AS prior_0, n1 / n AS prior_1, n2 / n AS prior_2,
       (CASE WHEN n0 > 0 THEN -n0 * ln(n0 / n) ELSE 0 END
        + CASE WHEN n1 > 0 THEN -n1 * ln(n1 / n) ELSE 0 END
        + CASE WHEN n2 > 0 THEN -n2 * ln(n2 / n) ELSE 0 END) / n AS log_loss
FROM counts
