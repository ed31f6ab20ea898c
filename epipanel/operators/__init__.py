"""Reusable DataFrame operators: ranking, collapsing repeats, sketches, joins."""
