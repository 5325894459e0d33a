"""Models trained on the logs and the effect table."""
