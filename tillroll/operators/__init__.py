"""Relational building blocks: joins, aggregations, windows, ordering, merge, dedupe."""
