"""Incremental jobs on Structured Streaming that survive restarts."""
