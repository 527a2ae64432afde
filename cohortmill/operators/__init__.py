"""Generic distributed operators with no study-specific logic."""
