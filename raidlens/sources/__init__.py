"""Readers and writers: stored tables, log text files, CSV exports."""
