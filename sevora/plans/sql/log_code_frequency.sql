SELECT code, count(*)::BIGINT AS log_rows, count(DISTINCT id)::BIGINT AS incidents,
       sum(volume)::BIGINT AS total_volume,
       count(*) FILTER (WHERE volume IS NULL)::BIGINT AS null_volume_rows
FROM clean_log GROUP BY code
