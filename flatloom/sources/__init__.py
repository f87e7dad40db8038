"""Capture sources, message parsing and sinks."""
