SELECT * FROM log_stats
