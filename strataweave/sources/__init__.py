"""Readers for stored tables, deliveries of raw lines, and relational databases."""
