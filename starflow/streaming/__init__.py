"""Structured Streaming jobs over the play log read as a stream of arriving files."""
