"""DataFrame operators of the planning rules."""
