"""Risk scoring, alerting and analytics for authentication logs on Apache Spark."""

__version__ = "0.1.0"
