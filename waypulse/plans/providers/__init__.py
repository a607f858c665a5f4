"""Provider requests, access keys and API health."""
