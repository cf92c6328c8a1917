"""Graph analytics on messages and user blocks."""
