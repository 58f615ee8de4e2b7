"""Structured Streaming jobs: pages, feeds, exports and match rows as they arrive."""
