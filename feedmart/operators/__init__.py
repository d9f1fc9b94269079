"""Reusable DataFrame operators for loads, reports and streaming jobs."""
