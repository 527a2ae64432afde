"""Data quality checks that catch silent errors before and after staging."""
