SELECT * FROM human_escalation_quality_checks
