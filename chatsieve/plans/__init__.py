"""Helpers for scalable query plans: lineage truncation, broadcast limits and skew handling."""
