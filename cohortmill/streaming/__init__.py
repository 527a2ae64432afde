"""Structured Streaming jobs that consume the status log and the staging tables."""
