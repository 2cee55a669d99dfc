"""Readers and writers for input datasets, landing files, topics and stored tables."""
