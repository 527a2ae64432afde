"""Cleaning, scoring, tokenising and archiving text corpora for language-model training."""
