"""Trip analytics on Apache Spark: cleaning, search, dashboards and trip-time prediction."""

__version__ = "0.1.0"
