"""Domain jobs: each function reads tables and returns a DataFrame."""
