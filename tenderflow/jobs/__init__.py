"""Batch jobs that take paths, validate inputs, write outputs and are safe to rerun."""
