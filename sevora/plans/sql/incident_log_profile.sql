SELECT s.id, s.fault_severity, s.location_id, s.count_log_feature, s.max_log_feature,
       s.median_log_feature, s.mean_log_feature, s.min_log_feature, r.location_count,
       r.log_order, r.loc_rank_ascend, r.loc_rank_descend, r.loc_rank_relative
FROM survivors s JOIN ranks r ON r.id = s.id
