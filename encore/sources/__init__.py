"""Readers and writers: the given tables, JSON files, the landing zone and the stored star."""
