"""Batch jobs that compose operators, validate data and write warehouse tables."""
