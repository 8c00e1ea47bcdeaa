"""Incremental refreshes driven by Structured Streaming over newly landed files."""
