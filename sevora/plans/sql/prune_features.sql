, dense_long AS (
  UNPIVOT (
    SELECT id, fault_severity,
           severity_type_1::DOUBLE AS severity_type_1, severity_type_2::DOUBLE AS severity_type_2,
           severity_type_3::DOUBLE AS severity_type_3, severity_type_4::DOUBLE AS severity_type_4,
           severity_type_5::DOUBLE AS severity_type_5, event_type_count::DOUBLE AS event_type_count,
           resource_type_count::DOUBLE AS resource_type_count,
           resource_type_1::DOUBLE AS resource_type_1, resource_type_2::DOUBLE AS resource_type_2,
           resource_type_3::DOUBLE AS resource_type_3, resource_type_4::DOUBLE AS resource_type_4,
           resource_type_5::DOUBLE AS resource_type_5, resource_type_6::DOUBLE AS resource_type_6,
           resource_type_7::DOUBLE AS resource_type_7, resource_type_8::DOUBLE AS resource_type_8,
           resource_type_9::DOUBLE AS resource_type_9, resource_type_10::DOUBLE AS resource_type_10,
           count_log_feature::DOUBLE AS count_log_feature, max_log_feature::DOUBLE AS max_log_feature,
           median_log_feature, mean_log_feature, min_log_feature::DOUBLE AS min_log_feature,
           location_count::DOUBLE AS location_count, loc_rank_ascend, loc_rank_descend,
           loc_rank_relative
    FROM core)
  ON COLUMNS(* EXCLUDE (id, fault_severity)) INTO NAME feature_name VALUE value),
indicators AS (
  SELECT DISTINCT e.id, 'event_type_' || e.code::VARCHAR AS feature_name
  FROM clean_event e JOIN event_levels l ON l.code = e.code AND l.frequent
  WHERE e.id IN (SELECT id FROM survivors)
  UNION ALL
  SELECT id, 'location_' || location_id::VARCHAR FROM ranks WHERE location_count > 10),
matrix_long AS (
  SELECT id, fault_severity, feature_name, value FROM dense_long WHERE value <> 0
  UNION ALL
  SELECT i.id, c.fault_severity, i.feature_name, 1.0::DOUBLE FROM indicators i JOIN core c ON c.id = i.id)
, model_inputs AS (
  SELECT name AS feature_name, grp, pos, name AS sort_text, 0 AS sort_num FROM (VALUES
    ('severity_type_1', 0, 1), ('severity_type_2', 0, 2), ('severity_type_3', 0, 3),
    ('severity_type_4', 0, 4), ('severity_type_5', 0, 5), ('event_type_count', 0, 6),
    ('resource_type_count', 2, 1), ('resource_type_1', 2, 2), ('resource_type_2', 2, 3),
    ('resource_type_3', 2, 4), ('resource_type_4', 2, 5), ('resource_type_5', 2, 6),
    ('resource_type_6', 2, 7), ('resource_type_7', 2, 8), ('resource_type_8', 2, 9),
    ('resource_type_9', 2, 10), ('resource_type_10', 2, 11), ('count_log_feature', 2, 12),
    ('max_log_feature', 2, 13), ('median_log_feature', 2, 14), ('mean_log_feature', 2, 15),
    ('min_log_feature', 2, 16), ('location_count', 2, 17),
    ('loc_rank_ascend', 4, 1), ('loc_rank_descend', 4, 2), ('loc_rank_relative', 4, 3)
  ) AS t(name, grp, pos)
  UNION ALL
  SELECT level_name, 1, 0, level_name, 0 FROM event_levels WHERE frequent
  UNION ALL
  SELECT level_name, 3, 0, '', location_id FROM location_levels WHERE frequent),
dictionary AS (
SELECT (row_number() OVER (ORDER BY grp, pos, sort_text COLLATE C, sort_num) - 1)::INTEGER AS slot,
       'f' || (row_number() OVER (ORDER BY grp, pos, sort_text COLLATE C, sort_num) - 1)::VARCHAR AS f,
       feature_name
FROM model_inputs),
importance AS (
  SELECT feature_name, count(*)::BIGINT AS imp FROM matrix_long
  WHERE fault_severity >= 0 GROUP BY feature_name)
SELECT d.f, d.feature_name, i.imp, coalesce(i.imp, 0) >= 1 AS kept
FROM dictionary d LEFT JOIN importance i ON i.feature_name = d.feature_name
