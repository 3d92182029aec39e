SELECT * FROM service_metrics_quality_checks
