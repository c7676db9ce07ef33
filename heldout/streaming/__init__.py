"""Streaming of the held-out estimation engine."""
