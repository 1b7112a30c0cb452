"""Readers and writers: stored tables, raw export lines, delimited text."""
