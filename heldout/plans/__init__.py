"""Plans of the held-out estimation engine."""
