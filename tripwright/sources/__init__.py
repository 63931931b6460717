"""Readers and writers for datasets, trip files, topics and keyed tables."""
