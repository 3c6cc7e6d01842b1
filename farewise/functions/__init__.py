"""Column-level helpers: exact money and rates, text booleans, coordinates."""
