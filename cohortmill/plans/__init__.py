"""Workflows that chain several jobs: full imports, restarts and dry-run publishes."""
