"""Streaming forms of the daily series, first offers and passenger balances."""
