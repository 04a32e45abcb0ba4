"""Structured Streaming jobs over the service update feed."""
