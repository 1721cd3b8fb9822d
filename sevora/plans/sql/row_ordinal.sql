SELECT id, (row_number() OVER (ORDER BY fault_severity = -1, log_order) - 1)::BIGINT AS row_ordinal
FROM survivors
