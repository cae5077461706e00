"""Structured Streaming jobs over landed drop files."""
