SELECT id, count(*)::BIGINT AS log_rows, sum(volume)::BIGINT AS total_volume,
       avg(volume)::DOUBLE AS mean_volume, stddev_samp(volume)::DOUBLE AS std_volume,
       max(volume)::INTEGER AS max_volume,
       count(*) FILTER (WHERE volume IS NULL)::BIGINT AS null_volume_rows
FROM clean_log GROUP BY id
