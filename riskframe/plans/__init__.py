"""Batch jobs. Each takes input and output paths and is safe to rerun."""
