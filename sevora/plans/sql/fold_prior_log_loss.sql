, folded AS (
  SELECT id, fault_severity, (('0x' || substr(md5('0:' || id::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER AS fold
  FROM core WHERE fault_severity >= 0),
per_fold AS (
  SELECT fold, count(*)::DOUBLE AS n, count(*) FILTER (WHERE fault_severity = 0)::DOUBLE AS n0,
         count(*) FILTER (WHERE fault_severity = 1)::DOUBLE AS n1,
         count(*) FILTER (WHERE fault_severity = 2)::DOUBLE AS n2
  FROM folded GROUP BY fold),
totals AS (SELECT sum(n) AS t, sum(n0) AS t0, sum(n1) AS t1, sum(n2) AS t2 FROM per_fold),
losses AS (
  SELECT fold, n,
         (CASE WHEN n0 > 0 THEN -n0 * ln(greatest((t0 - n0) / (t - n), 1e-15)) ELSE 0 END
          + CASE WHEN n1 > 0 THEN -n1 * ln(greatest((t1 - n1) / (t - n), 1e-15)) ELSE 0 END
          + CASE WHEN n2 > 0 THEN -n2 * ln(greatest((t2 - n2) / (t - n), 1e-15)) ELSE 0 END) / n AS log_loss
  FROM per_fold, totals WHERE n > 0)
SELECT fold::INTEGER AS fold, n::BIGINT AS held_out_rows, log_loss::DOUBLE AS log_loss, NULL::DOUBLE AS std FROM losses
UNION ALL
SELECT -1, sum(n)::BIGINT, avg(log_loss)::DOUBLE, stddev_pop(log_loss)::DOUBLE FROM losses
