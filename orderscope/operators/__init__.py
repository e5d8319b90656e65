"""DataFrame -> DataFrame analyses of the marketplace tables."""
