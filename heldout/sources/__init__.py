"""Sources of the held-out estimation engine."""
