"""Plans: each report or check as a function of (spark, location, parameters) returning a DataFrame."""
