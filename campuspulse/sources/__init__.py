"""Reading the raw topics and lookup tables."""
