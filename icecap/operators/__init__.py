"""DataFrame-to-DataFrame steps, grouped by subject."""
