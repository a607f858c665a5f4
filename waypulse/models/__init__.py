"""Models trained on the stored tables. Training is deterministic."""
