"""Readers and writers for CSV and JSON interchange files, stored tables and snapshots."""
