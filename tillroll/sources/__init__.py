"""Readers and writers for input tables, file formats, order messages and keyed serving tables."""
