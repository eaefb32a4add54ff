"""Readers for input tables, and writers for results, persisted tables and temporary data."""
