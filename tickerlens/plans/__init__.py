"""Query plans: each function takes input DataFrames and returns a lazy result."""
