"""Reusable DataFrame operators: insert-only merges, keys, stop rules, graphs, sketches."""
