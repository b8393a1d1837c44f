"""Readers and writers: stored tables, CSV exports, message topics."""
