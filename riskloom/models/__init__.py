"""Models fitted on entire tables. Each fitted model is a small, serializable object."""
