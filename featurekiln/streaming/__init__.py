"""Structured Streaming jobs over listing files and rate replies as they arrive."""
