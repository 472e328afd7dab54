"""Batch jobs that read input data and write tables, reports or collections."""
