"""Crash-safe storage for job output."""
