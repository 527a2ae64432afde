"""Cohort reports and models over uploaded and staged studies."""
