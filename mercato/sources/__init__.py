"""Readers, loaders and writers for raw feeds, landing files and derived tables."""
