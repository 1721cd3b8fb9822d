, folded AS (
  SELECT id, fault_severity, (('0x' || substr(md5('0:' || id::VARCHAR), 1, 8))::BIGINT % 10)::INTEGER AS fold
  FROM core WHERE fault_severity >= 0),
per_fold AS (
  SELECT fold, count(*) AS h, count(*) FILTER (WHERE fault_severity = 0) AS h0,
         count(*) FILTER (WHERE fault_severity = 1) AS h1,
         count(*) FILTER (WHERE fault_severity = 2) AS h2
  FROM folded GROUP BY fold),
all_folds AS (SELECT range::INTEGER AS fold FROM range(10))
SELECT a.fold, ((SELECT count(*) FROM folded) - coalesce(p.h, 0))::BIGINT AS training_rows,
       coalesce(p.h, 0)::BIGINT AS held_out_rows, coalesce(p.h0, 0)::BIGINT AS held_out_0,
       coalesce(p.h1, 0)::BIGINT AS held_out_1, coalesce(p.h2, 0)::BIGINT AS held_out_2
FROM all_folds a LEFT JOIN per_fold p ON p.fold = a.fold
