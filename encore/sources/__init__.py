"""Schemas, readers, writers and round trips of the tables the jobs use."""
