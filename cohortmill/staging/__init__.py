"""Load uploaded study files into typed, long-format staging tables."""
