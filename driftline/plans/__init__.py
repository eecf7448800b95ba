"""Batch jobs: each reads its inputs, applies the operators in order and publishes its outputs atomically."""
