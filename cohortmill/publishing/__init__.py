"""Publish staged change sets to the normalised production model."""
