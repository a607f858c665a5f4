"""Reports, live views and models over the stored readings."""
