"""Relational building blocks: enrichment, counters, windows and panes."""
