"""Structured Streaming jobs that keep tables up to date as late and restated rows arrive."""
