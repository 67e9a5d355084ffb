"""Streaming of martlake."""
