"""Column expressions shared by the jobs: text, numbers and paths."""
