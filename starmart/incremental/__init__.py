"""Incremental loads that update stored tables without a full rebuild.

Loads are idempotent by name: an interrupted load can be retried, and a committed load is skipped.
"""
