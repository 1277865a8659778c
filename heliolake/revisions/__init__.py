"""Revision history of published values and their accuracy against settled values."""
