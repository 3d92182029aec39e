SELECT * FROM service_time_by_resolution_level ORDER BY resolution_level
