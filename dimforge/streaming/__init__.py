"""Continuous processing of file deliveries with Structured Streaming."""
