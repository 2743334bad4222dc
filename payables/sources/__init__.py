"""Reading the twelve payables source tables."""
