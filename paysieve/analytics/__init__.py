"""Fraud analyses implemented as DataFrame transformations."""
