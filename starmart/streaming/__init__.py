"""Structured Streaming jobs over folders of extract deliveries."""
