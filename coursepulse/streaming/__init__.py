"""Incremental jobs: features maintained from streams and merged stored summaries."""
