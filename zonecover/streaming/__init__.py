"""Structured Streaming jobs. Each resumes from its checkpoint and retains late-arriving data."""
