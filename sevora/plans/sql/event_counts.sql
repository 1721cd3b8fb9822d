SELECT * FROM event_counts
