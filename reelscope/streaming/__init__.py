"""Structured Streaming jobs over crawled short reviews."""
