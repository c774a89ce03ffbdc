"""Reusable DataFrame operators: key management, lookups, ordering, constraint checks,
graph clustering and sketches."""
