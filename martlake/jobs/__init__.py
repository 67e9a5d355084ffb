"""Jobs of martlake."""
