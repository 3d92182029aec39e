"""Core data marts: staging, journeys, service times, escalations, reports and quality checks."""
