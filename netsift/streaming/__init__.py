"""Structured Streaming jobs over arriving flow records and packets."""
