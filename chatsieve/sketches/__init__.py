"""Mergeable sketches that approximate results too expensive to compute exactly."""
