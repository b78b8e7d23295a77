"""Readers for input tables, files and feed payloads, and the stored tables that jobs write."""
