"""Batch jobs that read from input folders and write tables, models and reports."""
