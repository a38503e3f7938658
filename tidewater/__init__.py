"""Change-data capture and incremental table delivery on Apache Spark."""

__version__ = "0.1.0"
