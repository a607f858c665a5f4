"""Road discovery, storage and routing."""
