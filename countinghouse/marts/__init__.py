"""Reporting views and analytical queries. Each takes a `Warehouse` and returns a lazy DataFrame."""
