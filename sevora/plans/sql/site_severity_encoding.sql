, folded AS (
  SELECT id, location_id, fault_severity,
         CASE WHEN fault_severity >= 0 THEN ('0x' || substr(md5('0:' || id::VARCHAR), 1, 8))::BIGINT % 10 ELSE -1 END AS fold
  FROM core)
SELECT a.id, count(b.id)::BIGINT AS site_labelled,
       coalesce(avg((b.fault_severity = 0)::INTEGER), 0)::DOUBLE AS site_share_0,
       coalesce(avg((b.fault_severity = 1)::INTEGER), 0)::DOUBLE AS site_share_1,
       coalesce(avg((b.fault_severity = 2)::INTEGER), 0)::DOUBLE AS site_share_2
FROM folded a LEFT JOIN folded b ON b.location_id = a.location_id AND b.fault_severity >= 0 AND b.fold <> a.fold
GROUP BY a.id
