"""Structured Streaming jobs over arriving frames and label revisions."""
