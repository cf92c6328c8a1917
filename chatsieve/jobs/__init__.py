"""Batch jobs that read from one location and write their outputs to another.

Each job takes ``(spark, data_dir, output_dir)`` and returns the data it wrote. If ``output_dir``
is omitted, the job writes to a new directory under ``spark.checkpoint.dir``.
"""
