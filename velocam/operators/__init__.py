"""DataFrame -> DataFrame operators of the enforcement pipeline."""
