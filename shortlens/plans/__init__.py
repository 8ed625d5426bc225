"""Batch jobs. Each reads its input, applies operators and publishes all of its output in one commit."""
