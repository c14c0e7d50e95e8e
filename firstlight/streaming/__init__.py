"""Structured Streaming jobs over the startup and event topics."""
