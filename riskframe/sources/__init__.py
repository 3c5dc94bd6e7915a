"""Readers and writers for tables, incoming files and persisted state."""
