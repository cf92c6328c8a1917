"""Data sources and sinks: tables, topics and durable stores."""
