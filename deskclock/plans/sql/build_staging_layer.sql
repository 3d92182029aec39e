SELECT * FROM data_quality_checks
