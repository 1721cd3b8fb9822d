SELECT * FROM event_levels
