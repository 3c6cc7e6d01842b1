"""Operators: DataFrame transforms that assemble, score, flag and attribute rides."""
