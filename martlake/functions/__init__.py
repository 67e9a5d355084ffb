"""Functions of martlake."""
