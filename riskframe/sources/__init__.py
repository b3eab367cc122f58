"""Readers for the stored tables, landed CSV files, broker messages and logs, and the sinks jobs write to."""
