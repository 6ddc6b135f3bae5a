"""Readers for dumps, tables and the live feed, and fault-tolerant storage for results."""
