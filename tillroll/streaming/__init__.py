"""Structured Streaming jobs that incrementally update stored tables as receipt data arrives."""
