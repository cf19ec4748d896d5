"""Reusable DataFrame operators: cleaning, joins, nesting, ranking and basket mining."""
