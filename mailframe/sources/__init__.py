"""Readers and writers: archive tables, message CSV exports and the warehouse."""
