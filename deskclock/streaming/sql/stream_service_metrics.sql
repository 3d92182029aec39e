SELECT * FROM service_time_metrics
