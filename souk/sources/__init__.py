"""Scans, sinks and storage layouts of the store tables."""
