"""DataFrame-to-DataFrame operators of the loaders and of the analyses over stored tables."""
