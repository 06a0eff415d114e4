"""Structured Streaming jobs: request scoring and service metrics from logs."""
