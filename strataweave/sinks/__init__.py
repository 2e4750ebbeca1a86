"""Sinks for warehouse layers, logs, lookup layouts and scratch tables.

Files are never overwritten. Each write goes to its own directory, and only directories created by
the running job are ever deleted.
"""
