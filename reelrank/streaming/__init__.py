"""Structured Streaming jobs: serving the request topic and monitoring it."""
