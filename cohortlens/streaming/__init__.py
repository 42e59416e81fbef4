"""Streaming jobs that incrementally update stored tables as records, scores and requests arrive."""
