"""Functions of the held-out estimation engine."""
