"""Readers and writers for files, stored tables, snapshots, topics, archives and databases."""
