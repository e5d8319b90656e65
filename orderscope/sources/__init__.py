"""Table schemas, readers, loaders and writers."""
