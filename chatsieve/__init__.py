"""Chat moderation on Apache Spark: block lists and word masking for tables and streams."""

__version__ = "0.1.0"
