"""Analyses implemented as DataFrame transformations, and their shared helpers."""
