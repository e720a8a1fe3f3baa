"""Structured Streaming jobs whose results are unaffected by delivery order, duplicates, crashes or restarts."""
