"""Structured Streaming jobs: catalogue documents and local files as they arrive."""
