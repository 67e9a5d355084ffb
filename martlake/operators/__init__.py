"""Operators of martlake."""
