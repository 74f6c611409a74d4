"""Structured Streaming jobs over live readings and serial frames."""
