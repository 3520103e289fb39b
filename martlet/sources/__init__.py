"""Readers and writers at the edges of the jobs: raw tables, CSV files, staged tables."""
