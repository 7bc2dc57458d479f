"""Structured Streaming jobs for live events and incoming daily files."""
