SELECT e.id, e.fault_severity,
       CASE WHEN ec.id IS NULL AND ls.id IS NULL THEN 'no_event_no_log'
            WHEN ec.id IS NULL THEN 'no_event' ELSE 'no_log' END AS reason
FROM entities e LEFT JOIN event_counts ec ON ec.id = e.id LEFT JOIN log_stats ls ON ls.id = e.id
WHERE ec.id IS NULL OR ls.id IS NULL
