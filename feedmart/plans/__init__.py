"""Batch jobs that write tables: loads, repairs and exports."""
