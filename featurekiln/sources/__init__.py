"""Readers of the feed's tables and resources, and the job's sinks."""
