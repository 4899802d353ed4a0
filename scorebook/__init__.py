"""Load, validate and analyse ball-by-ball cricket data with Apache Spark."""

__version__ = "0.1.0"
