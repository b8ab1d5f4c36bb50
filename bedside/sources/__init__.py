"""Readers for the raw message feed and the four lookup tables."""
