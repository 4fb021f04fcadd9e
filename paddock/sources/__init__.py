"""Reading the raw feed and writing lake tables."""
