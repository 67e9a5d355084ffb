"""Plans of martlake."""
