"""Batch jobs that compose the operators, validate their inputs, and publish to a warehouse."""
