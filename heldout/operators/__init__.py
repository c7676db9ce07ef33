"""Operators of the held-out estimation engine."""
