"""Structured Streaming jobs over landing folders of order lines and returns."""
