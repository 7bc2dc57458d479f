"""Batch jobs: each reads its inputs, applies operators, validates the output and publishes it."""
