"""Structured Streaming jobs that keep stored tables up to date and resume after a restart."""
