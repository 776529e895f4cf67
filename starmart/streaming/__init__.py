"""Structured Streaming jobs over a folder of delivered result files."""
