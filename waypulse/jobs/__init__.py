"""Batch jobs that read from and write to the given locations. All are safe to rerun."""
