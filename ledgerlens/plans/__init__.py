"""Report plans: each query reads the base tables under a location and returns a DataFrame."""
