"""Store bootstrapping, validation, browsing, export and retention."""
