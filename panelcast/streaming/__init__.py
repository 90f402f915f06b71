"""Structured Streaming jobs that consume the request and sales feeds."""
