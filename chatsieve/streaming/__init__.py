"""Structured Streaming jobs.

Each job takes ``(spark, data_dir, output_dir, state_dir)``, processes the files that have arrived
since its last run, stops, and returns its cumulative output. Pass ``Pace`` to limit the
micro-batch size or to keep the job running. ``state_dir`` holds the state needed for a restart and
must stay paired with its ``output_dir``; by default it is a subdirectory of ``output_dir``.
"""
