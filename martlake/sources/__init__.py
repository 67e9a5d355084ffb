"""Sources of martlake."""
