"""DataFrame-to-DataFrame transformations that neither depend on the current time nor modify tables."""
