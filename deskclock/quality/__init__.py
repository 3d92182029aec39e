"""Data quality audits, monitoring and quarantine for help desk data."""
