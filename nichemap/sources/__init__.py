"""Schemas, readers, writers and shared scratch space."""
