"""Batch jobs: operators wired to their inputs and outputs, safe to rerun and to restart."""
