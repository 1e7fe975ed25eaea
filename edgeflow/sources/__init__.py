"""Readers and writers: snapshot tables, raw edge files, text outputs, generated graphs."""
