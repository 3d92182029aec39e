"""Service-time analytics for a multi-tenant support desk, built on PySpark."""

__version__ = "0.1.0"
