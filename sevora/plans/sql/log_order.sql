SELECT id, log_order FROM log_order
