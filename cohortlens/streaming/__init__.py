"""Structured Streaming jobs that keep study tables current as exports land."""
