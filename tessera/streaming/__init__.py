"""Structured Streaming jobs over folders of trip files."""
