"""Readers and writers: stored tables, text lines, message logs, databases and files."""
