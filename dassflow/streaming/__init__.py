"""Streaming versions of the scoring, report, current-copy and export jobs."""
