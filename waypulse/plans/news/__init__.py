"""News about congested locations."""
