"""Incremental jobs on Structured Streaming: the revision feed and extract files as they arrive."""
