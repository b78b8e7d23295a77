"""Predefined queries. Each takes a SparkSession and an input folder, and returns a DataFrame.

Queries backed by a job that writes tables run it in a scratch warehouse and return its output. To
persist the tables, call the job in ``flightlens.plans`` or ``flightlens.streaming`` with your own
warehouse.
"""
