"""Structured Streaming jobs that update tables as trips, reports and requests arrive."""
