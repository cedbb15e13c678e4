"""Report plans: each reads landed tables from a folder and returns a DataFrame."""
