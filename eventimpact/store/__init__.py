"""Document store for analysis results, and its viewer."""
