-- Clean rows, entities and per-incident feature blocks over the raw tables
-- (train, test, severity_type, event_type, resource_type, log_feature).
-- A category is valid when, trimmed of white space, it reads '<prefix> <number>'.
parsed_train AS (
  SELECT id, location, fault_severity,
         TRY_CAST(regexp_extract(location, '^[\s\p{Z}]*location [\s\p{Z}]*(-?[0-9]+)[\s\p{Z}]*$', 1) AS INTEGER) AS location_id
  FROM train),
parsed_test AS (
  SELECT id, location,
         TRY_CAST(regexp_extract(location, '^[\s\p{Z}]*location [\s\p{Z}]*(-?[0-9]+)[\s\p{Z}]*$', 1) AS INTEGER) AS location_id
  FROM test),
parsed_severity AS (
  SELECT id, severity_type,
         TRY_CAST(regexp_extract(severity_type, '^[\s\p{Z}]*severity_type [\s\p{Z}]*(-?[0-9]+)[\s\p{Z}]*$', 1) AS INTEGER) AS code
  FROM severity_type),
parsed_event AS (
  SELECT id, event_type,
         TRY_CAST(regexp_extract(event_type, '^[\s\p{Z}]*event_type [\s\p{Z}]*(-?[0-9]+)[\s\p{Z}]*$', 1) AS INTEGER) AS code
  FROM event_type),
parsed_resource AS (
  SELECT id, resource_type,
         TRY_CAST(regexp_extract(resource_type, '^[\s\p{Z}]*resource_type [\s\p{Z}]*(-?[0-9]+)[\s\p{Z}]*$', 1) AS INTEGER) AS code
  FROM resource_type),
parsed_log AS (
  SELECT id, log_feature, volume, seq,
         TRY_CAST(regexp_extract(log_feature, '^[\s\p{Z}]*feature [\s\p{Z}]*(-?[0-9]+)[\s\p{Z}]*$', 1) AS INTEGER) AS code
  FROM log_feature),
clean_train AS (
  SELECT id, location, location_id, fault_severity FROM parsed_train
  WHERE location_id IS NOT NULL AND fault_severity IN (0, 1, 2)),
clean_test AS (
  SELECT id, location, location_id, -1 AS fault_severity FROM parsed_test
  WHERE location_id IS NOT NULL),
clean_severity AS (SELECT * FROM parsed_severity WHERE code IS NOT NULL),
clean_event AS (SELECT * FROM parsed_event WHERE code IS NOT NULL),
clean_resource AS (SELECT * FROM parsed_resource WHERE code IS NOT NULL),
clean_log AS (SELECT * FROM parsed_log WHERE code IS NOT NULL),
entities AS (
  SELECT id, fault_severity, location_id FROM (
    SELECT id, fault_severity, location_id,
           row_number() OVER (PARTITION BY id ORDER BY src, fault_severity, location_id) AS rn
    FROM (SELECT id, 0 AS src, fault_severity, location_id FROM clean_train
          UNION ALL
          SELECT id, 1 AS src, -1 AS fault_severity, location_id FROM clean_test))
  WHERE rn = 1),
event_counts AS (
  SELECT id, count(*)::BIGINT AS event_type_count FROM clean_event GROUP BY id),
log_stats AS (
  SELECT id, count(*)::BIGINT AS count_log_feature, max(code)::INTEGER AS max_log_feature,
         median(code)::DOUBLE AS median_log_feature, avg(code)::DOUBLE AS mean_log_feature,
         min(code)::INTEGER AS min_log_feature
  FROM clean_log GROUP BY id),
severity_ind AS (
  SELECT id,
         max(CASE WHEN code = 1 THEN 1 ELSE 0 END)::INTEGER AS severity_type_1,
         max(CASE WHEN code = 2 THEN 1 ELSE 0 END)::INTEGER AS severity_type_2,
         max(CASE WHEN code = 3 THEN 1 ELSE 0 END)::INTEGER AS severity_type_3,
         max(CASE WHEN code = 4 THEN 1 ELSE 0 END)::INTEGER AS severity_type_4,
         max(CASE WHEN code = 5 THEN 1 ELSE 0 END)::INTEGER AS severity_type_5
  FROM clean_severity GROUP BY id),
resource_ind AS (
  SELECT id, count(*)::BIGINT AS resource_type_count,
         max(CASE WHEN code = 1 THEN 1 ELSE 0 END)::INTEGER AS resource_type_1,
         max(CASE WHEN code = 2 THEN 1 ELSE 0 END)::INTEGER AS resource_type_2,
         max(CASE WHEN code = 3 THEN 1 ELSE 0 END)::INTEGER AS resource_type_3,
         max(CASE WHEN code = 4 THEN 1 ELSE 0 END)::INTEGER AS resource_type_4,
         max(CASE WHEN code = 5 THEN 1 ELSE 0 END)::INTEGER AS resource_type_5,
         max(CASE WHEN code = 6 THEN 1 ELSE 0 END)::INTEGER AS resource_type_6,
         max(CASE WHEN code = 7 THEN 1 ELSE 0 END)::INTEGER AS resource_type_7,
         max(CASE WHEN code = 8 THEN 1 ELSE 0 END)::INTEGER AS resource_type_8,
         max(CASE WHEN code = 9 THEN 1 ELSE 0 END)::INTEGER AS resource_type_9,
         max(CASE WHEN code = 10 THEN 1 ELSE 0 END)::INTEGER AS resource_type_10
  FROM clean_resource GROUP BY id),
first_app AS (
  SELECT id, min(seq) AS first_seq, count(*)::BIGINT AS lines FROM log_feature GROUP BY id),
log_order AS (
  SELECT id, first_seq,
         (row_number() OVER (ORDER BY first_seq, id) - 1)::DOUBLE / (count(*) OVER ())::DOUBLE AS log_order
  FROM first_app),
survivors AS (
  SELECT e.id, e.fault_severity, e.location_id, ec.event_type_count,
         ls.count_log_feature, ls.max_log_feature, ls.median_log_feature,
         ls.mean_log_feature, ls.min_log_feature, lo.log_order
  FROM entities e JOIN event_counts ec ON ec.id = e.id JOIN log_stats ls ON ls.id = e.id
       JOIN log_order lo ON lo.id = e.id),
ranked AS (
  SELECT id, location_id, log_order,
         (count(*) OVER (PARTITION BY location_id))::BIGINT AS location_count,
         (rank() OVER (PARTITION BY location_id ORDER BY log_order)
          + (count(*) OVER (PARTITION BY location_id, log_order) - 1) / 2.0)::DOUBLE AS asc_rank
  FROM survivors),
ranks AS (
  SELECT id, location_id, location_count, log_order,
         asc_rank AS loc_rank_ascend,
         (location_count + 1 - asc_rank)::DOUBLE AS loc_rank_descend,
         (round_even((asc_rank / location_count::DOUBLE) * 100, 0) / 100)::DOUBLE AS loc_rank_relative
  FROM ranked),
core AS (
  SELECT s.id, s.fault_severity, s.location_id,
         coalesce(sv.severity_type_1, 0)::INTEGER AS severity_type_1,
         coalesce(sv.severity_type_2, 0)::INTEGER AS severity_type_2,
         coalesce(sv.severity_type_3, 0)::INTEGER AS severity_type_3,
         coalesce(sv.severity_type_4, 0)::INTEGER AS severity_type_4,
         coalesce(sv.severity_type_5, 0)::INTEGER AS severity_type_5,
         s.event_type_count,
         coalesce(rs.resource_type_count, 0)::BIGINT AS resource_type_count,
         coalesce(rs.resource_type_1, 0)::INTEGER AS resource_type_1,
         coalesce(rs.resource_type_2, 0)::INTEGER AS resource_type_2,
         coalesce(rs.resource_type_3, 0)::INTEGER AS resource_type_3,
         coalesce(rs.resource_type_4, 0)::INTEGER AS resource_type_4,
         coalesce(rs.resource_type_5, 0)::INTEGER AS resource_type_5,
         coalesce(rs.resource_type_6, 0)::INTEGER AS resource_type_6,
         coalesce(rs.resource_type_7, 0)::INTEGER AS resource_type_7,
         coalesce(rs.resource_type_8, 0)::INTEGER AS resource_type_8,
         coalesce(rs.resource_type_9, 0)::INTEGER AS resource_type_9,
         coalesce(rs.resource_type_10, 0)::INTEGER AS resource_type_10,
         s.count_log_feature, s.max_log_feature, s.median_log_feature, s.mean_log_feature,
         s.min_log_feature, r.location_count, r.log_order, r.loc_rank_ascend,
         r.loc_rank_descend, r.loc_rank_relative
  FROM survivors s JOIN ranks r ON r.id = s.id
       LEFT JOIN severity_ind sv ON sv.id = s.id
       LEFT JOIN resource_ind rs ON rs.id = s.id),
event_levels AS (
  SELECT code, 'event_type_' || code::VARCHAR AS level_name, count(*)::BIGINT AS row_count,
         count(*) > 10 AS frequent,
         (row_number() OVER (ORDER BY count(*) DESC, code))::INTEGER AS frequency_rank
  FROM clean_event GROUP BY code),
location_levels AS (
  SELECT location_id, 'location_' || location_id::VARCHAR AS level_name,
         count(*)::BIGINT AS location_count, count(*) > 10 AS frequent
  FROM survivors GROUP BY location_id)
