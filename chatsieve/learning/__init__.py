"""Models trained on labels, blocks and usage. Persisted models are Spark ML pipelines."""
