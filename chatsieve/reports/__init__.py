"""Read-only reports. Each takes ``(spark, data_dir)`` and returns a DataFrame."""
