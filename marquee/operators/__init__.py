"""Reusable DataFrame operators: filters, unnesting, joins, aggregates, top-k, graphs and sketches."""
