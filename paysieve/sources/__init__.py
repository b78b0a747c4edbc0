"""Readers and writers for input tables, delivered CSV files, JSON requests and stored results."""
