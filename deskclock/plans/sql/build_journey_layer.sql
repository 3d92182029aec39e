SELECT * FROM journey_quality_checks
