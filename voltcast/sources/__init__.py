"""Readers and writers: the landing store, stored models, grid files, registry export files, tables."""
