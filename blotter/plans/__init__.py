"""Query plans over the raw tables: batch queries, reports and table readers."""
