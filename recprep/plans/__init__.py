"""Batch jobs that read input folders, chain operators and write output folders."""
