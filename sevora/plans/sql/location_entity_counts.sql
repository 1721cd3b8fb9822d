SELECT * FROM location_levels
