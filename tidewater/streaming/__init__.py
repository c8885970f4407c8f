"""Structured Streaming jobs driven by control markers."""
