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
  SELECT level_name, 3, 0, '', location_id FROM location_levels WHERE frequent)
SELECT (row_number() OVER (ORDER BY grp, pos, sort_text COLLATE C, sort_num) - 1)::INTEGER AS slot,
       'f' || (row_number() OVER (ORDER BY grp, pos, sort_text COLLATE C, sort_num) - 1)::VARCHAR AS f,
       feature_name
FROM model_inputs
