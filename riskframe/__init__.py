"""Credit-risk scoring from payment transactions, on Apache Spark."""

__version__ = "0.1.0"
