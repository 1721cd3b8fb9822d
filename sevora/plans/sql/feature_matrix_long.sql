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
SELECT id, fault_severity, feature_name, value FROM matrix_long
