"""Structured Streaming collection jobs over a landing folder of post files."""
