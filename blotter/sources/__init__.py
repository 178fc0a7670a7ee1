"""Readers and parsers for the three raw inputs: export lines, topic messages, code lookup."""
