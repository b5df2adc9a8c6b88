"""Readers and writers: stored tables, CSV exports, event topics and sinks."""
