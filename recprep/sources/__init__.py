"""Readers and writers for review data and job outputs."""
