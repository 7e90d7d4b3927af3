"""Structured Streaming jobs that keep keyed results current from extract files."""
