"""Composite jobs over a folder of tables."""
