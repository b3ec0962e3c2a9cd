"""Scans and sinks: landed trip files, the CSV copy, channels, footers, tables."""
