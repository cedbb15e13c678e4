"""Typed, distributed scans of the landed study exports."""
