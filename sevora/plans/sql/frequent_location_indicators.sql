SELECT id, 'location_' || location_id::VARCHAR AS feature_name, 1 AS value
FROM ranks WHERE location_count > 10
