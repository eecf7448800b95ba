"""Readers that turn raw inputs into typed rows, and the sinks that jobs publish to."""
