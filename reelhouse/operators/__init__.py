"""Reusable DataFrame operators: joins, aggregations, sequences and graphs."""
