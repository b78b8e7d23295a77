"""Structured Streaming jobs that update the warehouse tables as new polls arrive."""
